-- The records of the accepted files as text, with their header and whether their file still stands.
WITH accepted AS (
    SELECT *, row_number() OVER (PARTITION BY board_id, file_name
                                 ORDER BY delivered_at DESC, file_id DESC) = 1 AS standing
    FROM (${inspected_files})
    WHERE status = 'accepted'
),
records AS (
    SELECT file_id, header, standing,
           [if(list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                              'n/a', 'nan', 'null'], cell), NULL, cell) FOR cell IN record] AS cells
    FROM (SELECT file_id, header, standing, unnest(data) AS record FROM accepted)
)
SELECT file_id, header, standing,
       cells[list_position(header, 'job_id')] AS job_id,
       cells[list_position(header, 'internal_job_id')] AS internal_job_id,
       cells[list_position(header, 'absolute_url')] AS absolute_url,
       cells[list_position(header, 'title')] AS title,
       cells[list_position(header, 'department')] AS department,
       cells[list_position(header, 'location')] AS location,
       cells[list_position(header, 'company_name')] AS company_name,
       cells[list_position(header, 'open_date')] AS open_date,
       cells[list_position(header, 'close_date')] AS close_date
FROM records
