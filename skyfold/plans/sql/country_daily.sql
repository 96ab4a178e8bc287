-- Per country and UTC day: places, rows, exact mean temperature and rain total (half away from zero).
WITH u AS (
  SELECT country, CAST(timezone('UTC', time) AS DATE) AS fecha, city, latitude, longitude,
         CAST(round(temperature_2m * 1000000) AS HUGEINT) AS t,
         CAST(round(precipitation * 1000000) AS HUGEINT) AS p
  FROM hourly_history
), g AS (
  SELECT country, fecha,
         count(DISTINCT struct_pack(c := city, la := latitude, lo := longitude)) AS places,
         count(*) AS horas_registradas,
         sum(t) AS st, count(t) AS nt, sum(p) AS sp, count(p) AS np
  FROM u GROUP BY country, fecha
)
SELECT country, fecha, places, horas_registradas,
       CASE WHEN nt > 0 THEN CAST(sign(st) * ((2 * abs(st) + nt * 10000) // (2 * nt * 10000)) AS BIGINT) / 100.0 END AS temp_promedio,
       CASE WHEN np > 0 THEN CAST(sign(sp) * ((2 * abs(sp) + 10000) // 20000) AS BIGINT) / 100.0 END AS precipitacion_total_mm
FROM g
