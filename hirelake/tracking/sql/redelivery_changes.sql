WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY board_id, file_name
                                       ORDER BY delivered_at, file_id) AS previous_file_id,
           board_id, file_name
    FROM (${inspected_files})
    WHERE status = 'accepted'
    QUALIFY previous_file_id IS NOT NULL
),
records AS (
    SELECT file_id AS owner, [job_id, internal_job_id, absolute_url, title, department, location,
                              company_name, open_date, close_date] AS cells,
           row_number() OVER (PARTITION BY owner, cells) AS copy_number
    FROM (${read_history_csv})
),
shared AS (
    SELECT file_id, count(*) AS records
    FROM pairs
    JOIN records later ON later.owner = file_id
    JOIN records earlier ON earlier.owner = previous_file_id
     AND earlier.cells IS NOT DISTINCT FROM later.cells AND earlier.copy_number = later.copy_number
    GROUP BY ALL
)
SELECT pairs.*, ifnull(shared.records, 0) AS records_kept,
       (SELECT count(*) FROM records WHERE owner = file_id) - records_kept AS records_added,
       (SELECT count(*) FROM records WHERE owner = previous_file_id) - records_kept
           AS records_removed
FROM pairs LEFT JOIN shared USING (file_id)
