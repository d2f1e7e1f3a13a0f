-- Payloads without an observations array.
SELECT payload_id, series_id, fetched_at, 'no_observations' AS reason FROM payloads WHERE observations IS NULL
