-- Per landed file: rows, keyed rows and rows whose key the hourly history lacks.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings
  WHERE city IS NOT NULL AND time IS NOT NULL
)
, fresh AS (
  SELECT source_file, count(*) AS new_rows
  FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM hourly_history s WHERE s.city = k.city AND s.time = k.hour)
  GROUP BY source_file
)
SELECT b.source_file, count(*) AS rows,
       count(CASE WHEN b.city IS NOT NULL AND b.time IS NOT NULL THEN 1 END) AS keyed_rows,
       coalesce(any_value(f.new_rows), 0) AS new_rows
FROM bronze_readings b LEFT JOIN fresh f ON f.source_file = b.source_file
GROUP BY b.source_file
