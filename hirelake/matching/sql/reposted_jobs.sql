WITH adverts AS (${adverts})
SELECT DISTINCT ON (later.job_id)
       later.job_id, later.company_name, later.title, later.open_date,
       earlier.job_id AS previous_job_id,
       CAST(later.open_date - earlier.close_date AS INTEGER) AS gap_days
FROM adverts AS later
JOIN adverts AS earlier USING (company_name, location)
WHERE lower(earlier.title) = lower(later.title) AND earlier.open_date < later.open_date
  AND gap_days BETWEEN 0 AND 30
ORDER BY earlier.close_date DESC, earlier.job_id DESC
