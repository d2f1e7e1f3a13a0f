-- Month-end closes that differ once quotes arriving over two days late count.
WITH v AS (SELECT quote_id, upper(trim(symbol)) AS symbol, quoted_at, CAST(trim(close) AS DOUBLE) AS close, received_at
    FROM quotes
    WHERE upper(trim(symbol)) <> '' AND regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')),
pick AS (
  SELECT symbol, CAST(date_trunc('month', quoted_at) AS DATE) AS date, close, quoted_at, quote_id,
         received_at <= quoted_at + INTERVAL 2 DAY AS on_time
  FROM v
),
b AS (
  SELECT symbol, date, close AS final_close FROM pick
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quoted_at DESC, quote_id) = 1
),
a AS (
  SELECT symbol, date, close AS on_time_close FROM pick WHERE on_time
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quoted_at DESC, quote_id) = 1
)
SELECT b.symbol, b.date, a.on_time_close, b.final_close
FROM b LEFT JOIN a ON a.symbol = b.symbol AND a.date = b.date
WHERE a.on_time_close IS NULL OR a.on_time_close <> b.final_close
