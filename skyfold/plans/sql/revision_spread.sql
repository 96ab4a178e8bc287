-- Keys extracted by two or more runs, with the spread of their temperatures.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
SELECT city, hour AS time, count(DISTINCT extracted_at) AS extractions,
       min(temperature_2m) AS temp_min, max(temperature_2m) AS temp_max,
       max(temperature_2m) - min(temperature_2m) AS temp_range
FROM keyed
GROUP BY city, hour
HAVING count(DISTINCT extracted_at) >= 2
