-- Per run: replies, locations, locations with an accepted reply, the others, and Bronze rows.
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
, scored AS (
  SELECT requested_at, location_id,
         status = 'ok' AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS accepted,
         coalesce(json_array_length(doc, '$.hourly.time'), 0) AS hours
  FROM decoded
)
SELECT requested_at, count(*) AS responses, count(DISTINCT location_id) AS locations,
       count(DISTINCT CASE WHEN accepted THEN location_id END) AS succeeded,
       count(DISTINCT location_id) - count(DISTINCT CASE WHEN accepted THEN location_id END) AS failed,
       CAST(sum(CASE WHEN accepted THEN hours ELSE 0 END) AS BIGINT) AS rows
FROM scored
GROUP BY requested_at
