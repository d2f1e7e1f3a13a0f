-- First delivered valid quote per symbol and timestamp.
SELECT symbol, quoted_at, min(quote_id) AS quote_id, arg_min(close, quote_id) AS close
FROM (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
    FROM quotes
    WHERE upper(trim(symbol)) <> '' AND regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')) AS v
GROUP BY symbol, quoted_at
