-- Raw key values that occur more than once.
SELECT 'quotes_symbol_time' AS check_name,
       symbol || '|' || strftime(quoted_at, '%Y-%m-%d %H:%M:%S.%f') AS key_value, count(*) AS n_rows
FROM quotes WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
GROUP BY symbol, quoted_at HAVING count(*) > 1
UNION ALL
SELECT 'receipts_key', area_code || '|' || strftime(date, '%Y-%m-%d') || '|' || source, count(*)
FROM receipts WHERE area_code IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL
GROUP BY area_code, date, source HAVING count(*) > 1
