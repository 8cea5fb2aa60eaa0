SELECT * EXCLUDE (internal_job_id, absolute_url, company_name),
       CAST(date_diff('day', open_date, close_date) AS INTEGER) AS days_to_fill
FROM (${clean_postings})
WHERE days_to_fill IS NOT NULL
