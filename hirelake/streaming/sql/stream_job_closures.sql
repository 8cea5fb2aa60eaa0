SELECT board_id, job_id, last_seen, close_date
FROM (${infer_close_dates})
WHERE close_date IS NOT NULL
