-- Valid quotes: non-empty normalised symbol and a plain decimal close.
SELECT quote_id, symbol, quoted_at, close
FROM (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
    FROM quotes
    WHERE upper(trim(symbol)) <> '' AND regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')) AS v
