-- Per run: distinct keys, those seen earlier (history or an earlier run), and new ones.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
, runs AS (SELECT DISTINCT extracted_at, city, hour FROM keyed),
firsts AS (SELECT city, hour, min(extracted_at) AS first_run FROM runs GROUP BY city, hour)
SELECT r.extracted_at, count(*) AS keys,
       count(CASE WHEN r.extracted_at > f.first_run
                    OR EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = r.city AND s.time = r.hour)
                  THEN 1 END) AS seen_before,
       count(*) - count(CASE WHEN r.extracted_at > f.first_run
                    OR EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = r.city AND s.time = r.hour)
                  THEN 1 END) AS new_keys
FROM runs r JOIN firsts f ON f.city = r.city AND f.hour = r.hour
GROUP BY r.extracted_at
