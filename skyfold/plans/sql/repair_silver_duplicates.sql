-- The hourly history with one row per (city, time): earliest extraction, then earliest load, then smallest values.
SELECT city, country, latitude, longitude, time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY extracted_at, loaded_at, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST) AS rn
  FROM hourly_history
)
WHERE rn = 1
