WITH failures AS (
    SELECT board_id, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY board_id
                                                                  ORDER BY fetched_at) AS pause
    FROM (${feed_response_audit})
    WHERE outcome IN ('no_answer', 'http_error', 'invalid')
)
SELECT board_id, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures
FROM (SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY board_id
                                                           ORDER BY fetched_at) AS burst
      FROM failures)
GROUP BY board_id, burst
