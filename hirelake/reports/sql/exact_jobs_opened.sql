-- The true figures that the monthly sketches estimate.
SELECT department, CAST(year(month_start) AS INTEGER) AS open_year, count(DISTINCT job_id) AS jobs
FROM (${labelled_postings})
WHERE job_id IS NOT NULL
GROUP BY CUBE (department, open_year)
HAVING jobs > 0
