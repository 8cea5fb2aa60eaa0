WITH source AS (${ingest_history})
SELECT *, 'delivered' AS origin FROM source WHERE job_id IS NOT NULL
UNION ALL SELECT *, 'delivered' FROM (FROM source WHERE job_id IS NULL EXCEPT FROM raw_history)
UNION ALL SELECT *, 'stored' FROM raw_history ANTI JOIN source USING (job_id)
