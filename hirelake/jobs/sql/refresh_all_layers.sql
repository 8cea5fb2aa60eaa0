WITH raw_history AS (${ingest_history}), raw_current AS (${ingest_current})
SELECT * FROM (${relation_counts})
