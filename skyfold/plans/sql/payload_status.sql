-- Status of every stored reply (fetch_failed, malformed, api_error, ok), with reason and hour count.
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
SELECT response_id, location_id, requested_at, status,
       CASE WHEN status = 'api_error' THEN json_extract_string(doc, '$.reason')
            WHEN status IN ('fetch_failed', 'malformed') THEN error END AS reason,
       CASE WHEN status = 'ok' THEN CAST(coalesce(json_array_length(doc, '$.hourly.time'), 0) AS INTEGER) END AS hours
FROM decoded
