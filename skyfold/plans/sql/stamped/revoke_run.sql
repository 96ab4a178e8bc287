-- The history without the rows extracted on 2026-05-08, their hours refilled from other runs (load stamp left out).
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND CAST(timezone('UTC', extracted_at) AS DATE) <> DATE '2026-05-08'
), remaining AS (
  SELECT * FROM hourly_history WHERE CAST(timezone('UTC', extracted_at) AS DATE) <> DATE '2026-05-08'
), gone AS (
  SELECT DISTINCT city, time FROM hourly_history h WHERE CAST(timezone('UTC', extracted_at) AS DATE) = DATE '2026-05-08'
     AND NOT EXISTS (SELECT 1 FROM remaining r WHERE r.city = h.city AND r.time = h.time)
)
SELECT city, country, latitude, longitude, time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at FROM remaining
UNION ALL
SELECT city, country, latitude, longitude, hour AS time, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_at
FROM (SELECT k.*, row_number() OVER (PARTITION BY k.city, k.hour ORDER BY extracted_at, country, latitude, longitude, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST) AS rn
      FROM keyed k JOIN gone g ON g.city = k.city AND g.time = k.hour)
WHERE rn = 1
