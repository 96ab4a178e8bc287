-- One row per (city, time) over the history and the keyed landed rows: latest extraction wins (load stamp left out).
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
, candidates AS (
  SELECT city, country, latitude, longitude, time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at, 0 AS src FROM hourly_history
  UNION ALL
  SELECT city, country, latitude, longitude, hour AS time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at, 1 AS src FROM keyed
)
SELECT city, country, latitude, longitude, time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY extracted_at DESC, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST, src) AS rn FROM candidates)
WHERE rn = 1
