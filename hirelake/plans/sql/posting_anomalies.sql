WITH to_check AS (${filled_postings})
SELECT * EXCLUDE (labels, broken, issues),
       broken[1] AS is_missing_job_id, broken[2] AS is_missing_internal_id,
       broken[3] AS is_missing_absolute_url, broken[4] AS is_missing_title,
       broken[5] AS is_missing_department, broken[6] AS is_missing_location,
       broken[7] AS is_missing_company_name, broken[8] AS is_missing_both_dates,
       broken[9] AS is_close_before_open, broken[10] AS is_missing_open,
       broken[11] AS is_negative_job_id, broken[12] AS is_negative_internal_id,
       issues
FROM (${rule_checks})
WHERE issues <> ''
