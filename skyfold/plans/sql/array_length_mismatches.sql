-- Ok replies with an hourly object whose measure arrays are missing, null or of another length than time.
WITH parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND try(json_type(body)) = 'OBJECT' THEN body END AS doc
  FROM api_responses
), decoded AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'fetch_failed'
         WHEN doc IS NULL THEN 'malformed'
         WHEN json_type(doc, '$.error') IS NULL OR json_type(doc, '$.error') = 'NULL' THEN 'ok'
         WHEN json_extract(doc, '$.error')::VARCHAR IN ('false', '""', '[]', '{}') THEN 'ok'
         WHEN json_type(doc, '$.error') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND json_extract(doc, '$.error')::DOUBLE = 0 THEN 'ok'
         ELSE 'api_error' END AS status
  FROM parsed
)
, measures AS (
  SELECT unnest(['temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation',
                 'wind_speed_10m', 'surface_pressure', 'cloud_cover']) AS measure
), lens AS (
  SELECT d.response_id, m.measure,
         CAST(coalesce(json_array_length(d.doc, '$.hourly.time'), 0) AS INTEGER) AS time_len,
         CASE WHEN json_type(d.doc, '$.hourly.' || m.measure) = 'ARRAY'
              THEN CAST(json_array_length(d.doc, '$.hourly.' || m.measure) AS INTEGER) END AS array_len
  FROM decoded d, measures m
  WHERE d.status = 'ok' AND json_type(d.doc, '$.hourly') = 'OBJECT'
)
SELECT response_id, measure, time_len, array_len
FROM lens
WHERE array_len IS NULL OR array_len <> time_len
