SELECT * EXCLUDE (version), count(*) FILTER (version = 1) AS old_rows,
       count(*) FILTER (version = 2) AS new_rows
FROM (SELECT *, 1 AS version FROM raw_history UNION ALL SELECT *, 2 FROM (${ingest_history}))
GROUP BY ALL
HAVING old_rows <> new_rows
