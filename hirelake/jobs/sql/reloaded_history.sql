-- The history table after a load, which keeps the stored rows if it accepts no file.
SELECT * FROM (${ingest_history})
UNION ALL
SELECT * FROM raw_history WHERE 'accepted' NOT IN (SELECT status FROM (${inspected_files}))
