-- Daily metrics per place and UTC day of the hourly history, exact and rounded half away from zero
-- (refresh stamp left out).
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
FROM hourly_history
GROUP BY city, country, latitude, longitude, CAST(timezone('UTC', time) AS DATE)
