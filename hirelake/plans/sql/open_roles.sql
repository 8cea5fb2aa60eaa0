WITH unclosed AS (SELECT * FROM (${labelled_postings}) WHERE close_date IS NULL),
first_openings AS (SELECT job_id AS job, min(open_date) AS earliest FROM unclosed GROUP BY job)
SELECT job_id, ifnull(title, 'Untitled Role') AS title, department, location, company_name,
       coalesce(open_date, earliest, ${as_of}) AS open_date
FROM unclosed JOIN first_openings ON job_id IS NOT DISTINCT FROM job
