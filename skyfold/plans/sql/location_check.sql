-- Registry rows with missing values, entries listed twice, or names shared by other places.
WITH checked AS (
  SELECT
    l.location_id,
    list_filter([
      CASE WHEN l.city IS NULL THEN 'city' END,
      CASE WHEN l.country IS NULL THEN 'country' END,
      CASE WHEN l.latitude IS NULL THEN 'latitude' END,
      CASE WHEN l.longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS missing,
    EXISTS (SELECT 1 FROM locations o
            WHERE o.location_id <> l.location_id
              AND o.city IS NOT DISTINCT FROM l.city AND o.country IS NOT DISTINCT FROM l.country
              AND o.latitude IS NOT DISTINCT FROM l.latitude AND o.longitude IS NOT DISTINCT FROM l.longitude) AS repeated,
    EXISTS (SELECT 1 FROM locations o
            WHERE o.city = l.city
              AND (o.country IS DISTINCT FROM l.country OR o.latitude IS DISTINCT FROM l.latitude
                   OR o.longitude IS DISTINCT FROM l.longitude)) AS shared_name
  FROM locations l
)
SELECT location_id, missing, repeated, shared_name
FROM checked
WHERE len(missing) > 0 OR repeated OR shared_name
