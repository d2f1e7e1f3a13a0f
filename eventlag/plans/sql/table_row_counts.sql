-- Row count of every input table.
SELECT 'quotes' AS table_name, count(*) AS row_count FROM quotes
UNION ALL SELECT 'payloads', count(*) FROM payloads
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'areas', count(*) FROM areas
UNION ALL SELECT 'named_periods', count(*) FROM named_periods
