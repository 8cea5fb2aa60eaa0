SELECT job_id, column_name, count(DISTINCT cell) AS distinct_values,
       count(*) - count(cell) AS null_rows, count(*) AS job_rows
FROM (SELECT job_id, CAST(COLUMNS(* EXCLUDE (job_id)) AS VARCHAR) FROM (${clean_postings}))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (job_id))))
WHERE job_id IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
