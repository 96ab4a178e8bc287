-- Versions of every hour: stretches of successive extractions with the same values.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings WHERE city IS NOT NULL AND time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, country, latitude, longitude, hour, extracted_at ORDER BY temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST) AS rn
  FROM keyed
), texts AS (
  SELECT *, concat_ws('|', coalesce(CAST(temperature_2m AS VARCHAR), '-'), coalesce(CAST(relative_humidity_2m AS VARCHAR), '-'), coalesce(CAST(apparent_temperature AS VARCHAR), '-'), coalesce(CAST(precipitation AS VARCHAR), '-'), coalesce(CAST(wind_speed_10m AS VARCHAR), '-'), coalesce(CAST(surface_pressure AS VARCHAR), '-'), coalesce(CAST(cloud_cover AS VARCHAR), '-')) AS measures
  FROM ranked WHERE rn = 1
), marked AS (
  SELECT *, CASE WHEN measures = lag(measures) OVER (PARTITION BY city, country, latitude, longitude, hour ORDER BY extracted_at) THEN 0 ELSE 1 END AS opens
  FROM texts
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY city, country, latitude, longitude, hour ORDER BY extracted_at) AS version FROM marked
), versions AS (
  SELECT city, country, latitude, longitude, hour, version, min(temperature_2m) AS temperature_2m, min(relative_humidity_2m) AS relative_humidity_2m, min(apparent_temperature) AS apparent_temperature,
         min(precipitation) AS precipitation, min(wind_speed_10m) AS wind_speed_10m, min(surface_pressure) AS surface_pressure, min(cloud_cover) AS cloud_cover, min(extracted_at) AS valid_from, count(*) AS extractions
  FROM numbered GROUP BY city, country, latitude, longitude, hour, version
)
SELECT city, country, latitude, longitude, hour AS time, temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, wind_speed_10m, surface_pressure, cloud_cover, valid_from,
       lead(valid_from) OVER (PARTITION BY city, country, latitude, longitude, hour ORDER BY valid_from) AS valid_to, extractions
FROM versions
