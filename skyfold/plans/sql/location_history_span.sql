-- Span, rows, distinct hours and places per city text of the hourly history.
SELECT city, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       count(DISTINCT time) AS hours,
       count(DISTINCT struct_pack(c := country, la := latitude, lo := longitude)) AS places
FROM hourly_history
GROUP BY city
