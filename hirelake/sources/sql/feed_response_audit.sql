SELECT response_id, board_id, fetched_at, outcome,
       CAST(if(outcome IN ('ok', 'empty'), len(jobs), NULL) AS INTEGER) AS jobs_listed
FROM (${inspected_responses})
