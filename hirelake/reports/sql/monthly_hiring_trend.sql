WITH dated AS (
    SELECT * FROM (${labelled_postings}) WHERE job_id IS NOT NULL AND open_date IS NOT NULL
),
months AS (
    SELECT department,
           unnest(generate_series(min(month_start), ${as_of}, INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY department
),
openings AS (
    SELECT department, month_start, count(DISTINCT job_id) AS opened FROM dated GROUP BY ALL
),
closings AS (
    SELECT department, date_trunc('month', close_date)::DATE AS month_start,
           count(DISTINCT job_id) AS closed
    FROM dated GROUP BY 1, 2
)
SELECT department, month_start, ifnull(opened, 0) AS jobs_opened, ifnull(closed, 0) AS jobs_closed,
       avg(jobs_opened) OVER (series ROWS 2 PRECEDING) AS opened_mean_3m,
       jobs_opened / lag(opened, 12) OVER series - 1 AS opened_growth
FROM months
LEFT JOIN openings USING (department, month_start)
LEFT JOIN closings USING (department, month_start)
WINDOW series AS (PARTITION BY department ORDER BY month_start)
