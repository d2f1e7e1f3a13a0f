-- Natural log of month-end closes; null when the close is not positive.
WITH m AS (WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
    FROM quotes
    WHERE upper(trim(symbol)) <> '' AND regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')),
d AS (SELECT symbol, quoted_at, arg_min(close, quote_id) AS close FROM v GROUP BY symbol, quoted_at)
SELECT symbol, CAST(date_trunc('month', quoted_at) AS DATE) AS date,
       arg_max(close, quoted_at) AS close, max(quoted_at) AS last_quoted_at
FROM d
GROUP BY symbol, CAST(date_trunc('month', quoted_at) AS DATE))
SELECT symbol, date, CASE WHEN close > 0 THEN ln(close) END AS log_close FROM m
