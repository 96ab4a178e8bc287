-- Replies whose stored try count or final error disagrees with the per-try log.
WITH lines AS (SELECT DISTINCT attempt_id, response_id, attempt, outcome FROM fetch_attempts),
per_response AS (
  SELECT response_id, count(*) AS logged, count(DISTINCT attempt) AS numbers,
         min(attempt) AS first_number, max(attempt) AS last_number,
         arg_max(outcome, struct_pack(a := attempt, i := attempt_id)) AS last_outcome
  FROM lines GROUP BY response_id
)
SELECT r.response_id, r.attempts, coalesce(p.logged, 0) AS logged, p.last_outcome
FROM api_responses r LEFT JOIN per_response p ON p.response_id = r.response_id
WHERE coalesce(p.logged, 0) <> r.attempts
   OR NOT coalesce(p.numbers = r.attempts AND p.first_number = 1 AND p.last_number = r.attempts, false)
   OR (p.last_outcome = 'ok' AND r.error IS NOT NULL)
   OR (p.last_outcome <> 'ok' AND r.error IS NULL)
