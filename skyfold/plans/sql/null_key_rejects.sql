-- Landed rows the Silver load drops because city or time is missing.
SELECT source_file, city, country, time, extracted_at,
       CASE WHEN city IS NULL AND time IS NULL THEN 'both' WHEN city IS NULL THEN 'city' ELSE 'time' END AS reason
FROM bronze_readings
WHERE city IS NULL OR time IS NULL
