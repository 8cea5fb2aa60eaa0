-- The facts of the star schema with their dimension values, without the keys.
SELECT job_id, title, company_name, days_to_fill, department, location, month_start
FROM (${labelled_postings})
