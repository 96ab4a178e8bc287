-- Per location: replies, distinct logged tries, retried, gave up, timeouts, most tries.
WITH lines AS (SELECT DISTINCT attempt_id, response_id, outcome FROM fetch_attempts),
per_response AS (
  SELECT response_id, count(*) AS logged, count(CASE WHEN outcome = 'timeout' THEN 1 END) AS timeouts
  FROM lines GROUP BY response_id
)
SELECT r.location_id, count(*) AS responses, coalesce(sum(p.logged), 0) AS attempts,
       count(CASE WHEN r.attempts > 1 THEN 1 END) AS retried,
       count(r.error) AS gave_up,
       coalesce(sum(p.timeouts), 0) AS timeouts,
       max(r.attempts) AS max_attempts
FROM api_responses r LEFT JOIN per_response p ON p.response_id = r.response_id
GROUP BY r.location_id
