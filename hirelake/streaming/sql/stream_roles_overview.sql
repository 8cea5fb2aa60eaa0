WITH raw_current AS (${ingest_current})
SELECT * FROM (${roles_overview})
