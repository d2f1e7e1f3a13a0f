-- The monthly panel per area: index rows with lags, the rate and monthly tax revenue.
WITH f AS (WITH r AS (WITH i AS (WITH m AS (WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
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
WINDOW w AS (PARTITION BY symbol ORDER BY date)), r AS (WITH o AS (
  SELECT payload_id, series_id, fetched_at, unnest(observations) AS ob FROM payloads WHERE observations IS NOT NULL
), c AS (
  SELECT series_id, CAST(date_trunc('month', CAST(ob.date AS DATE)) AS DATE) AS date,
         CAST(trim(ob.value) AS DOUBLE) AS rate, fetched_at, payload_id
  FROM o WHERE regexp_full_match(trim(ob.value), '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT series_id, date, rate FROM c
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1), t AS (WITH j AS (WITH s AS (WITH rt AS (WITH i AS (WITH m AS (WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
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
FROM i WHERE pct_change IS NOT NULL), q AS (WITH r AS (SELECT area_code, date, lower(trim(source)) AS source, receipts_bn
FROM receipts WHERE receipts_bn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code, date, lower(trim(source)) ORDER BY loaded_at DESC, receipts_bn DESC) = 1) SELECT area_code, date, receipts_bn FROM r WHERE source = 'official_quarterly'),
b AS (SELECT area_code, min(date) AS lo, max(date) AS hi FROM q GROUP BY area_code)
SELECT DISTINCT a.area_code, rt.date
FROM areas AS a JOIN rt ON rt.symbol = a.index_symbol JOIN b ON b.area_code = a.area_code
WHERE rt.date BETWEEN b.lo AND b.hi), q AS (WITH r AS (SELECT area_code, date, lower(trim(source)) AS source, receipts_bn
FROM receipts WHERE receipts_bn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code, date, lower(trim(source)) ORDER BY loaded_at DESC, receipts_bn DESC) = 1) SELECT area_code, date, receipts_bn FROM r WHERE source = 'official_quarterly')
SELECT s.area_code, s.date, q.date AS quarter_date, q.receipts_bn AS receipts_saar
FROM s ASOF LEFT JOIN q ON s.area_code = q.area_code AND s.date >= q.date) SELECT area_code, date, quarter_date, receipts_saar, receipts_saar / 12 AS tax_revenue_monthly FROM j)
SELECT a.area_code, f.date, f.close AS index_close, f.monthly_return AS index_return, f.downturn,
       r.rate, t.tax_revenue_monthly, f.downturn_lag_1m, f.downturn_lag_2m, f.downturn_lag_3m, f.downturn_lag_4m, f.downturn_lag_5m, f.downturn_lag_6m, f.downturn_lag_7m, f.downturn_lag_8m, f.downturn_lag_9m, f.downturn_lag_10m, f.downturn_lag_11m, f.downturn_lag_12m
FROM areas AS a
JOIN f ON f.symbol = a.index_symbol
JOIN r ON r.series_id = a.rate_series AND r.date = f.date
LEFT JOIN t ON t.area_code = a.area_code AND t.date = f.date
