-- Downturn flags of the previous 1..12 rows.
WITH r AS (WITH i AS (WITH m AS (WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
    FROM quotes
    WHERE upper(trim(symbol)) <> '' AND regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')),
d AS (SELECT symbol, quoted_at, arg_min(close, quote_id) AS close FROM v GROUP BY symbol, quoted_at)
SELECT symbol, CAST(date_trunc('month', quoted_at) AS DATE) AS date,
       arg_max(close, quoted_at) AS close, max(quoted_at) AS last_quoted_at
FROM d
GROUP BY symbol, CAST(date_trunc('month', quoted_at) AS DATE)),
p AS (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM m)
SELECT symbol, date, close, CASE WHEN prev <> 0 THEN (close / prev - 1) * 100 END AS pct_change FROM p)
SELECT symbol, date, close, pct_change / 100 AS monthly_return,
       CASE WHEN pct_change / 100 <= -0.05 THEN 1 ELSE 0 END AS downturn
FROM i WHERE pct_change IS NOT NULL)
SELECT symbol, date, close, monthly_return, downturn,
       lag(downturn, 1) OVER w AS downturn_lag_1m,
       lag(downturn, 2) OVER w AS downturn_lag_2m,
       lag(downturn, 3) OVER w AS downturn_lag_3m,
       lag(downturn, 4) OVER w AS downturn_lag_4m,
       lag(downturn, 5) OVER w AS downturn_lag_5m,
       lag(downturn, 6) OVER w AS downturn_lag_6m,
       lag(downturn, 7) OVER w AS downturn_lag_7m,
       lag(downturn, 8) OVER w AS downturn_lag_8m,
       lag(downturn, 9) OVER w AS downturn_lag_9m,
       lag(downturn, 10) OVER w AS downturn_lag_10m,
       lag(downturn, 11) OVER w AS downturn_lag_11m,
       lag(downturn, 12) OVER w AS downturn_lag_12m
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY date)
