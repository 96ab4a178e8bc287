-- New keys that first arrived more than 72 hours after their hour.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
, fresh AS (
  SELECT city, hour AS time, min(extracted_at) AS first_extracted_at
  FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = k.city AND s.time = k.hour)
  GROUP BY city, hour
)
SELECT city, time, first_extracted_at,
       (epoch_us(first_extracted_at) - epoch_us(time)) / 3600000000.0 AS lag_hours
FROM fresh
WHERE (epoch_us(first_extracted_at) - epoch_us(time)) / 3600000000.0 > 72
