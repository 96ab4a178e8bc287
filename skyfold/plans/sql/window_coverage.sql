-- Whether each ok reply covers its requested window: hour count and first hour against the run's window start.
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
, hours AS (
  SELECT d.response_id, t.value AS hour_text
  FROM decoded d, json_each(d.doc, '$.hourly.time') t
  WHERE d.status = 'ok'
), parsed_hours AS (
  SELECT response_id,
         coalesce(
           CASE WHEN regexp_full_match(h, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(h || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(h, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(h || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS t
  FROM (SELECT response_id, hour_text ->> '$' AS h FROM hours)
), spans AS (
  SELECT response_id, min(t) AS first_time, max(t) AS last_time FROM parsed_hours GROUP BY response_id
), ok AS (
  SELECT d.response_id, CAST(24 * (d.past_days + d.forecast_days) AS INTEGER) AS expected_hours,
         CAST(coalesce(json_array_length(d.doc, '$.hourly.time'), 0) AS INTEGER) AS hours,
         s.first_time, s.last_time,
         timezone('UTC', CAST(CAST(timezone('UTC', d.requested_at) AS DATE) - d.past_days AS TIMESTAMP)) AS window_start
  FROM decoded d LEFT JOIN spans s ON s.response_id = d.response_id
  WHERE d.status = 'ok'
)
SELECT response_id, expected_hours, hours, first_time, last_time, window_start,
       coalesce(hours = expected_hours AND first_time = window_start, false) AS complete
FROM ok
