-- Latest official quarter on or before each spine month.
WITH s AS (WITH rt AS (WITH i AS (WITH m AS (WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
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
FROM s ASOF LEFT JOIN q ON s.area_code = q.area_code AND s.date >= q.date
