-- Stored replies that yield no Bronze rows: failed, malformed or API-error bodies, and ok bodies of incomplete locations.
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
SELECT response_id, location_id, requested_at,
       CASE WHEN status = 'ok' THEN 'invalid_location' ELSE status END AS status,
       CASE WHEN status = 'ok' THEN array_to_string(list_filter([
                 CASE WHEN country IS NULL THEN 'country' END,
                 CASE WHEN latitude IS NULL THEN 'latitude' END,
                 CASE WHEN longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL), ',')
            WHEN status = 'api_error' THEN json_extract_string(doc, '$.reason')
            ELSE error END AS reason
FROM decoded
WHERE status <> 'ok' OR country IS NULL OR latitude IS NULL OR longitude IS NULL
