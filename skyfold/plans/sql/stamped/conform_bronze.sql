-- Keyed landed rows in Silver shape, every copy kept (load stamp left out).
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
SELECT city, country, latitude, longitude, hour AS time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at FROM keyed
