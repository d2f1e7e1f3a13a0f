-- Monthly rates: the latest fetch of each month wins; missing values never do.
WITH o AS (
  SELECT payload_id, series_id, fetched_at, unnest(observations) AS ob FROM payloads WHERE observations IS NOT NULL
), c AS (
  SELECT series_id, CAST(date_trunc('month', CAST(ob.date AS DATE)) AS DATE) AS date,
         CAST(trim(ob.value) AS DOUBLE) AS rate, fetched_at, payload_id
  FROM o WHERE regexp_full_match(trim(ob.value), '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT series_id, date, rate FROM c
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1
