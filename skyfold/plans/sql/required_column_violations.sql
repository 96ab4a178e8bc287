-- Keyed landed rows lacking country or coordinates, flagged when their key is new.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
SELECT city, hour AS time, extracted_at, source_file,
       list_filter([CASE WHEN country IS NULL THEN 'country' END,
                    CASE WHEN latitude IS NULL THEN 'latitude' END,
                    CASE WHEN longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS missing,
       NOT EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = k.city AND s.time = k.hour) AS new_key
FROM keyed k
WHERE country IS NULL OR latitude IS NULL OR longitude IS NULL
