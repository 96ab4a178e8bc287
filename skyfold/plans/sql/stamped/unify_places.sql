-- Daily metrics with renamed or slightly moved places under their registry entry (refresh stamp left out).
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings WHERE city IS NOT NULL AND country IS NOT NULL AND time IS NOT NULL
), rows_of_both AS (
  SELECT city, country, latitude, longitude, time, extracted_at, temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, wind_speed_10m, surface_pressure, cloud_cover FROM hourly_history
  UNION ALL
  SELECT city, country, latitude, longitude, hour AS time, extracted_at, temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, wind_speed_10m, surface_pressure, cloud_cover FROM keyed
), places AS (
  SELECT DISTINCT city, country, latitude, longitude FROM rows_of_both
), near AS (
  SELECT p.city, p.country, p.latitude, p.longitude, l.location_id, l.city AS own_city, l.latitude AS own_latitude, l.longitude AS own_longitude,
         abs(CAST(p.latitude AS DECIMAL(12, 6)) - CAST(l.latitude AS DECIMAL(12, 6))) AS north, abs(CAST(p.longitude AS DECIMAL(12, 6)) - CAST(l.longitude AS DECIMAL(12, 6))) AS east
  FROM places p JOIN locations l ON p.country = l.country AND lower(regexp_replace(nfc_normalize(p.city), '^\s+|\s+$', '', 'g')) = lower(regexp_replace(nfc_normalize(l.city), '^\s+|\s+$', '', 'g'))
), nearest AS (
  SELECT *, row_number() OVER (PARTITION BY city, country, latitude, longitude ORDER BY north + east, location_id) AS rn FROM near WHERE north <= 0.1 AND east <= 0.1
), named AS (
  SELECT coalesce(n.own_city, r.city) AS city, r.country, coalesce(n.own_latitude, r.latitude) AS latitude, coalesce(n.own_longitude, r.longitude) AS longitude, r.time, r.extracted_at, r.temperature_2m, r.relative_humidity_2m, r.apparent_temperature, r.precipitation, r.wind_speed_10m, r.surface_pressure, r.cloud_cover
  FROM rows_of_both r LEFT JOIN (SELECT * FROM nearest WHERE rn = 1) n ON r.city = n.city AND r.country = n.country AND r.latitude = n.latitude AND r.longitude = n.longitude
), hours AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, country, latitude, longitude, time ORDER BY extracted_at, temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST, precipitation NULLS FIRST, wind_speed_10m NULLS FIRST, surface_pressure NULLS FIRST, cloud_cover NULLS FIRST) AS rn FROM named) WHERE rn = 1
)
SELECT city, country, latitude, longitude, CAST(timezone('UTC', time) AS DATE) AS fecha,
       CASE WHEN count(temperature_2m) > 0 THEN CAST(sign(sum(CAST(round(temperature_2m * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(temperature_2m * 1000000) AS HUGEINT))) + count(temperature_2m) * 10000) // (2 * count(temperature_2m) * 10000)) AS BIGINT) / 100.0 END AS temp_promedio,
       CAST(sign(CAST(round(max(temperature_2m) * 1000000) AS HUGEINT)) * ((2 * abs(CAST(round(max(temperature_2m) * 1000000) AS HUGEINT)) + 1 * 10000) // (2 * 1 * 10000)) AS BIGINT) / 100.0 AS temp_maxima,
       CAST(sign(CAST(round(min(temperature_2m) * 1000000) AS HUGEINT)) * ((2 * abs(CAST(round(min(temperature_2m) * 1000000) AS HUGEINT)) + 1 * 10000) // (2 * 1 * 10000)) AS BIGINT) / 100.0 AS temp_minima,
       CASE WHEN count(apparent_temperature) > 0 THEN CAST(sign(sum(CAST(round(apparent_temperature * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(apparent_temperature * 1000000) AS HUGEINT))) + count(apparent_temperature) * 10000) // (2 * count(apparent_temperature) * 10000)) AS BIGINT) / 100.0 END AS sensacion_termica_promedio,
       CASE WHEN count(precipitation) > 0 THEN CAST(sign(sum(CAST(round(precipitation * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(precipitation * 1000000) AS HUGEINT))) + 1 * 10000) // (2 * 1 * 10000)) AS BIGINT) / 100.0 END AS precipitacion_total_mm,
       CASE WHEN count(wind_speed_10m) > 0 THEN CAST(sign(sum(CAST(round(wind_speed_10m * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(wind_speed_10m * 1000000) AS HUGEINT))) + count(wind_speed_10m) * 10000) // (2 * count(wind_speed_10m) * 10000)) AS BIGINT) / 100.0 END AS viento_promedio_kmh,
       CAST(sign(CAST(round(max(wind_speed_10m) * 1000000) AS HUGEINT)) * ((2 * abs(CAST(round(max(wind_speed_10m) * 1000000) AS HUGEINT)) + 1 * 10000) // (2 * 1 * 10000)) AS BIGINT) / 100.0 AS viento_maximo_kmh,
       CASE WHEN count(relative_humidity_2m) > 0 THEN CAST(sign(sum(CAST(round(relative_humidity_2m * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(relative_humidity_2m * 1000000) AS HUGEINT))) + count(relative_humidity_2m) * 100000) // (2 * count(relative_humidity_2m) * 100000)) AS BIGINT) / 10.0 END AS humedad_promedio_pct,
       CASE WHEN count(cloud_cover) > 0 THEN CAST(sign(sum(CAST(round(cloud_cover * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cloud_cover * 1000000) AS HUGEINT))) + count(cloud_cover) * 100000) // (2 * count(cloud_cover) * 100000)) AS BIGINT) / 10.0 END AS nubosidad_promedio_pct,
       count(*) AS horas_registradas
FROM hours
GROUP BY city, country, latitude, longitude, CAST(timezone('UTC', time) AS DATE)
