-- Per place and UTC month: exact temperature mean, extremes and rain total, rounded half away from zero.
WITH u AS (
  SELECT city, country, latitude, longitude, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month,
         CAST(round(temperature_2m * 1000000) AS HUGEINT) AS t,
         CAST(round(precipitation * 1000000) AS HUGEINT) AS p
  FROM hourly_history
), g AS (
  SELECT city, country, latitude, longitude, month,
         sum(t) AS st, count(t) AS nt, max(t) AS xt, min(t) AS mt, sum(p) AS sp, count(p) AS np,
         count(*) AS horas_registradas
  FROM u GROUP BY city, country, latitude, longitude, month
)
SELECT city, country, latitude, longitude, month,
       CASE WHEN nt > 0 THEN CAST(sign(st) * ((2 * abs(st) + nt * 10000) // (2 * nt * 10000)) AS BIGINT) / 100.0 END AS temp_promedio,
       CAST(sign(xt) * ((2 * abs(xt) + 10000) // 20000) AS BIGINT) / 100.0 AS temp_maxima,
       CAST(sign(mt) * ((2 * abs(mt) + 10000) // 20000) AS BIGINT) / 100.0 AS temp_minima,
       CASE WHEN np > 0 THEN CAST(sign(sp) * ((2 * abs(sp) + 10000) // 20000) AS BIGINT) / 100.0 END AS precipitacion_total_mm,
       horas_registradas
FROM g
