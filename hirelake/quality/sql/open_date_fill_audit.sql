SELECT job_id, title, close_date, ifnull(of_all, ${as_of}) AS silver_open_date,
       CASE WHEN of_all IS NULL THEN 'as_of' WHEN job_id IS NULL THEN 'null_id_group'
            ELSE 'same_job' END AS filled_from,
       if(close_date IS NULL, ifnull(of_open, ${as_of}), NULL) AS gold_open_date,
       (silver_open_date > close_date) IS TRUE AS opens_after_close
FROM (SELECT *, min(open_date) OVER job AS of_all,
             min(open_date) FILTER (close_date IS NULL) OVER job AS of_open
      FROM (${clean_postings})
      WINDOW job AS (PARTITION BY job_id))
WHERE open_date IS NULL
