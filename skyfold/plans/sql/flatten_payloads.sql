-- One row per ok reply and position of hourly.time, measures taken by position, location from the reply row.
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
, positions AS (
  SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.hourly.time'), 0) AS BIGINT))) AS pos
  FROM decoded
  WHERE status = 'ok'
)
SELECT response_id, CAST(pos AS INTEGER) AS position, city, country, latitude, longitude,
       json_extract_string(doc, '$.hourly.time[' || pos || ']') AS time,
       requested_at AS extracted_at,
       TRY_CAST(json_extract_string(doc, '$.hourly.temperature_2m[' || pos || ']') AS DOUBLE) AS temperature_2m,
       CAST(TRY_CAST(json_extract_string(doc, '$.hourly.relative_humidity_2m[' || pos || ']') AS DOUBLE) AS BIGINT) AS relative_humidity_2m,
       TRY_CAST(json_extract_string(doc, '$.hourly.apparent_temperature[' || pos || ']') AS DOUBLE) AS apparent_temperature,
       TRY_CAST(json_extract_string(doc, '$.hourly.precipitation[' || pos || ']') AS DOUBLE) AS precipitation,
       TRY_CAST(json_extract_string(doc, '$.hourly.wind_speed_10m[' || pos || ']') AS DOUBLE) AS wind_speed_10m,
       TRY_CAST(json_extract_string(doc, '$.hourly.surface_pressure[' || pos || ']') AS DOUBLE) AS surface_pressure,
       CAST(TRY_CAST(json_extract_string(doc, '$.hourly.cloud_cover[' || pos || ']') AS DOUBLE) AS BIGINT) AS cloud_cover
FROM positions
