WITH source AS (
    SELECT * EXCLUDE (landed_at, standing, response_id, job_position, board_id, fetched_at)
    FROM (${listed_postings})
    WHERE standing AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id
                               ORDER BY fetched_at DESC, response_id DESC, job_position) = 1
)
SELECT *, 'replaced' AS merge_action FROM source SEMI JOIN raw_current USING (job_id)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN raw_current USING (job_id)
UNION ALL SELECT *, 'kept' FROM raw_current ANTI JOIN source USING (job_id)
