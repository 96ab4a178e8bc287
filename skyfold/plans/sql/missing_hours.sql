-- Whole UTC hours between each city's first and last stored hour that it lacks.
WITH bounds AS (
  SELECT city, min(time) AS lo, max(time) AS hi FROM hourly_history GROUP BY city
), hours AS (
  SELECT city, unnest(generate_series(
           date_trunc('hour', lo) + CASE WHEN date_trunc('hour', lo) = lo THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END,
           hi, INTERVAL 1 HOUR)) AS time
  FROM bounds
)
SELECT h.city, h.time
FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = h.city AND s.time = h.time)
