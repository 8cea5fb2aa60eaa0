-- Each job object of the usable responses, with its parsed ids and date, and whether its response
-- is the last of its board.
WITH usable AS (
    SELECT *, row_number() OVER (PARTITION BY board_id
                                 ORDER BY fetched_at DESC, response_id DESC) = 1 AS standing
    FROM (${inspected_responses})
    WHERE outcome = 'ok'
),
listed AS (
    SELECT response_id, board_id, fetched_at, landed_at, standing, unnest(jobs) AS job,
           CAST(generate_subscripts(jobs, 1) AS INTEGER) AS job_position
    FROM usable
),
to_parse AS (
    SELECT unnest(job ->> ['id', 'internal_job_id', 'updated_at']) AS raw_value FROM listed
),
parsed AS (${parsed_values})
SELECT listed.*, public_id.parsed_id AS job_id, internal_id.parsed_id AS internal_job_id,
       edited.parsed_date AS open_date
FROM listed
LEFT JOIN parsed public_id ON public_id.raw_value = (job ->> 'id')
LEFT JOIN parsed internal_id ON internal_id.raw_value = (job ->> 'internal_job_id')
LEFT JOIN parsed edited ON edited.raw_value = (job ->> 'updated_at')
