-- Each distinct response with its jobs and its outcome.
SELECT * EXCLUDE (body_text, body, shape),
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR shape NOT IN ('NULL', 'ARRAY')
              OR len([1 FOR job IN jobs IF json_type(job) IS DISTINCT FROM 'OBJECT']) > 0
                THEN 'invalid'
            WHEN len(jobs) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome
FROM (SELECT *, TRY_CAST(body_text AS JSON) AS body,
             ifnull(json_type(body, '$.jobs'), 'NULL') AS shape,
             json_extract(body, '$.jobs[*]') AS jobs
      FROM (SELECT DISTINCT * FROM board_responses))
