-- The cleaned postings with an open date for every row.
WITH clean AS (${clean_postings}),
first_openings AS (SELECT job_id AS job, min(open_date) AS earliest FROM clean GROUP BY job)
SELECT clean.*, coalesce(open_date, earliest, ${as_of}) AS open_date_filled
FROM clean JOIN first_openings ON job_id IS NOT DISTINCT FROM job
