SELECT lower(trim(title, ' ')) AS title, count(*) AS rows_estimate
FROM (${raw_postings})
WHERE trim(title, ' ') <> ''
GROUP BY 1
QUALIFY rows_estimate * 500 >= sum(rows_estimate) OVER ()
