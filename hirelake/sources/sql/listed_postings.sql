-- The flattened jobs, with when their response landed and whether it is the last of its board.
WITH listed AS (${listed_jobs}),
first_labels AS (
    SELECT response_id, job_position,
           any_value(label) FILTER (label_kind = 'department') AS department,
           any_value(label) FILTER (label_kind = 'location') AS location
    FROM (${listed_labels})
    WHERE label_position = 1
    GROUP BY ALL
)
SELECT landed_at, standing, response_id, job_position, board_id, fetched_at, job_id,
       internal_job_id, ifnull(job ->> 'absolute_url', '') AS absolute_url,
       ifnull(job ->> 'title', '') AS title, ifnull(department, '') AS department,
       ifnull(location, '') AS location, ifnull(company_name, '') AS company_name,
       open_date, CAST(NULL AS DATE) AS close_date
FROM listed
LEFT JOIN first_labels USING (response_id, job_position)
LEFT JOIN boards USING (board_id)
