-- City texts carried by more than one (country, latitude, longitude) in the landed rows.
SELECT city,
       count(DISTINCT struct_pack(c := country, la := latitude, lo := longitude)) AS places,
       list_sort(list_distinct(list(country))) AS countries
FROM bronze_readings
WHERE city IS NOT NULL
GROUP BY city
HAVING count(DISTINCT struct_pack(c := country, la := latitude, lo := longitude)) > 1
