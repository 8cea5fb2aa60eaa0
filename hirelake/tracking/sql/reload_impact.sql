WITH jobs AS (
    SELECT nullif(trim(company_name, ' '), '') AS company_name, job_id,
           bool_or(is_stored) AS was, bool_or(NOT is_stored) AS stays
    FROM (SELECT *, true AS is_stored FROM raw_history
          UNION ALL SELECT *, false FROM (${reloaded_history}))
    WHERE job_id IS NOT NULL
    GROUP BY ALL
)
SELECT company_name, count(*) FILTER (was) AS stored_jobs, count(*) FILTER (NOT stays) AS lost_jobs,
       count(*) FILTER (NOT was) AS gained_jobs, lost_jobs / nullif(stored_jobs, 0) AS lost_share
FROM jobs
GROUP BY company_name
