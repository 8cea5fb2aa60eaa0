WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY board_id, job_id
                              ORDER BY fetched_at, response_id) AS turn,
           turn - row_number() OVER (PARTITION BY board_id, job_id, title, department, location
                                     ORDER BY fetched_at, response_id) AS run
    FROM (${sightings})
)
SELECT board_id, job_id, CAST(row_number() OVER job AS INTEGER) AS version_number,
       title, department, location, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER job AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY board_id, job_id, title, department, location, run
WINDOW job AS (PARTITION BY board_id, job_id ORDER BY min(turn))
