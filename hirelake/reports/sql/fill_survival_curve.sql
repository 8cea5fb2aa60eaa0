WITH jobs AS (
    SELECT ifnull(department, 'Unknown Department') AS department,
           (close_date <= ${as_of}) IS TRUE AS has_closed,
           CAST(if(has_closed, close_date, ${as_of}) - open_date AS INTEGER) AS days_open
    FROM (${job_master_records})
    WHERE open_date <= ${as_of} AND (close_date < open_date) IS NOT TRUE
)
SELECT department, days_open, at_risk, count(*) AS closed,
       product(1 - closed / at_risk) OVER (PARTITION BY department ORDER BY days_open) AS still_open
FROM (SELECT *, count(*) OVER (PARTITION BY department ORDER BY days_open DESC) AS at_risk
      FROM jobs)
WHERE has_closed
GROUP BY department, days_open, at_risk
