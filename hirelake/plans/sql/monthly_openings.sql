SELECT month_start, department, location, count(job_id) AS jobs_opened
FROM (SELECT DISTINCT CAST(date_trunc('month', open_date_filled) AS DATE) AS month_start,
                      department, location, job_id
      FROM (${filled_postings}))
GROUP BY ALL
