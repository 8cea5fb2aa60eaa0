SELECT job_id,
       first(internal_job_id ORDER BY open_date DESC NULLS LAST, internal_job_id DESC)
           FILTER (internal_job_id IS NOT NULL) AS internal_job_id,
       any_value(absolute_url ORDER BY open_date DESC NULLS LAST, absolute_url DESC)
           AS absolute_url,
       any_value(title ORDER BY open_date DESC NULLS LAST, title DESC) AS title,
       any_value(department ORDER BY open_date DESC NULLS LAST, department DESC) AS department,
       any_value(location ORDER BY open_date DESC NULLS LAST, location DESC) AS location,
       any_value(company_name ORDER BY open_date DESC NULLS LAST, company_name DESC)
           AS company_name,
       min(open_date) AS open_date, max(close_date) AS close_date, count(*) AS source_rows
FROM (${clean_postings})
WHERE job_id IS NOT NULL
GROUP BY job_id
