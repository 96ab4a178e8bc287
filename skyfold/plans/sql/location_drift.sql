-- Coordinates of (city, country) pairs seen at more than one position in the landed rows.
WITH coords AS (
  SELECT city, country, latitude, longitude,
         min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at, count(*) AS rows
  FROM bronze_readings
  WHERE city IS NOT NULL
  GROUP BY city, country, latitude, longitude
)
SELECT c.*
FROM coords c
WHERE (SELECT count(*) FROM coords o
       WHERE o.city = c.city AND o.country IS NOT DISTINCT FROM c.country) > 1
