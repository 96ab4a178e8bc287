-- Rows and distinct hour texts per extraction run and city of the landed rows.
SELECT extracted_at, city, count(*) AS rows, count(DISTINCT time) AS hours
FROM bronze_readings
GROUP BY extracted_at, city
