SELECT 2 AS version_number, false AS is_current, * FROM (${reloaded_history})
UNION ALL
SELECT 3, true, * FROM raw_history
