-- Keys (city, time) held by more than one row of the hourly history.
SELECT city, time, count(*) AS copies,
       count(DISTINCT struct_pack(c := country, la := latitude, lo := longitude)) AS places,
       count(DISTINCT extracted_at) AS extractions
FROM hourly_history
GROUP BY city, time
HAVING count(*) > 1
