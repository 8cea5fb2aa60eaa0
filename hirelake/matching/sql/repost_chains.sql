WITH RECURSIVE jobs AS (${adverts}),
reposts AS (${reposted_jobs}),
chains AS (
    SELECT job_id, job_id AS first_job_id, 1 AS attempt, open_date AS first_open_date
    FROM jobs ANTI JOIN reposts USING (job_id)
    UNION ALL
    SELECT reposts.job_id, first_job_id, attempt + 1, first_open_date
    FROM chains JOIN reposts ON previous_job_id = chains.job_id
)
SELECT chains.*, CAST(close_date - first_open_date AS INTEGER) AS days_since_first
FROM chains JOIN jobs USING (job_id)
