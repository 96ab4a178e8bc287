-- Rows and distinct hours per city and UTC day of the hourly history.
SELECT city, CAST(timezone('UTC', time) AS DATE) AS fecha,
       count(*) AS rows, count(DISTINCT time) AS hours, 24 - count(DISTINCT time) AS missing_hours
FROM hourly_history
GROUP BY city, CAST(timezone('UTC', time) AS DATE)
