-- Newest day in a Gold table of the history alone against the newest hour after loading all complete landed rows.
WITH keyed AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M%z') END,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time || '+0000', '%Y-%m-%dT%H:%M:%S%z') END) AS hour
  FROM bronze_readings WHERE city IS NOT NULL AND country IS NOT NULL AND time IS NOT NULL
), silver AS (
  SELECT city, country, latitude, longitude, time FROM hourly_history
  UNION ALL
  SELECT city, country, latitude, longitude, hour FROM keyed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), newest AS (
  SELECT city, country, latitude, longitude, max(day) AS newest_day, max(time) AS newest_time
  FROM (SELECT city, country, latitude, longitude, CAST(NULL AS DATE) AS day, time FROM silver
        UNION ALL SELECT city, country, latitude, longitude, CAST(timezone('UTC', time) AS DATE), NULL FROM hourly_history)
  GROUP BY city, country, latitude, longitude
)
SELECT *, CAST(datediff('day', newest_day, CAST(timezone('UTC', newest_time) AS DATE)) AS INTEGER) AS lag_days FROM newest
