-- Rows per layout of the raw hour text: minutes, seconds, other or null.
SELECT CASE
         WHEN time IS NULL THEN 'null'
         WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL THEN 'minutes'
         WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(time, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'seconds'
         ELSE 'other' END AS format,
       count(*) AS rows
FROM bronze_readings
GROUP BY 1
