-- The jobs about which enough is known to tell whether they are reposts.
SELECT * FROM (${job_master_records})
WHERE COLUMNS(['company_name', 'title', 'location', 'open_date']) IS NOT NULL
