SELECT department, location, month_start, count(*) AS total_roles,
       count(*) - count(close_date) AS currently_open, count(DISTINCT job_id) AS distinct_jobs,
       avg(days_to_fill) AS mean_days_to_fill
FROM (${labelled_postings})
GROUP BY CUBE (department, location, month_start)
HAVING total_roles > 0
