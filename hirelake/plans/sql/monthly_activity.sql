SELECT month_start, count(job_id) AS roles_opened,
       count(job_id) FILTER (closings > 0) AS roles_closed
FROM (SELECT month_start, job_id, count(close_date) AS closings
      FROM (${labelled_postings}) GROUP BY ALL)
GROUP BY ALL
