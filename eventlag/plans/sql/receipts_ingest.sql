-- One receipts value per area, quarter and normalised source: the latest load.
SELECT area_code, date, lower(trim(source)) AS source, receipts_bn
FROM receipts WHERE receipts_bn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code, date, lower(trim(source)) ORDER BY loaded_at DESC, receipts_bn DESC) = 1
