-- The rows of both bronze tables, each with the name of its table.
SELECT 'raw_history' AS source_table, * FROM raw_history
UNION ALL BY NAME
SELECT 'raw_current' AS source_table, * FROM raw_current
