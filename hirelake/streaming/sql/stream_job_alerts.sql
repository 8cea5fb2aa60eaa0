WITH history AS (
    SELECT job_id AS known_job,
           max(close_date) FILTER ((close_date < open_date) IS NOT TRUE) AS last_close
    FROM raw_history GROUP BY job_id
)
SELECT board_id, job_id, if(known_job IS NULL, 'new', 'listed_after_close') AS alert,
       min(fetched_at) AS first_raised, last_close
FROM (${flatten_feed_jobs}) LEFT JOIN history ON known_job = job_id
WHERE job_id IS NOT NULL
  AND (known_job IS NULL OR CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) > last_close)
GROUP BY ALL
