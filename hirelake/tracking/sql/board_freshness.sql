WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY fetched_at, response_id) AS turn
    FROM (${feed_response_audit})
)
SELECT board_id, company_name, count(turn) AS responses, arg_max(outcome, turn) AS last_outcome,
       max(fetched_at) FILTER (outcome = 'ok') AS last_ok_at,
       ifnull(arg_max(jobs_listed, turn) FILTER (outcome = 'ok'), 0) AS jobs_loaded,
       responses - ifnull(max(turn) FILTER (outcome = 'ok'), 0) AS responses_since_ok
FROM boards LEFT JOIN answers USING (board_id)
GROUP BY board_id, company_name
