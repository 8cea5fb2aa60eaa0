-- The current table after a feed load, which keeps the stored rows if it finds no job.
WITH loaded AS (${ingest_current})
SELECT * FROM loaded
UNION ALL
SELECT * FROM raw_current WHERE NOT EXISTS (FROM loaded)
