-- Normalised city names (NFC, outer white space removed, lower case) reached by two or more distinct texts.
WITH texts AS (
  SELECT city FROM locations WHERE city IS NOT NULL
  UNION
  SELECT city FROM bronze_readings WHERE city IS NOT NULL
), normalized AS (
  SELECT city, lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS normalized FROM texts
), counts AS (
  SELECT city, count(*) AS rows FROM bronze_readings WHERE city IS NOT NULL GROUP BY city
)
SELECT n.normalized, list_sort(list(n.city)) AS variants, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows
FROM normalized n LEFT JOIN counts c ON c.city = n.city
GROUP BY n.normalized
HAVING count(*) >= 2
