WITH months AS (
    SELECT company_name, month_start, count(DISTINCT job_id) AS jobs_opened,
           min(month_start) OVER (PARTITION BY company_name) AS first_month
    FROM (${labelled_postings})
    WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND open_date IS NOT NULL
    GROUP BY company_name, month_start
),
baselines AS (
    SELECT later.company_name, later.month_start, later.jobs_opened,
           ifnull(earlier.jobs_opened, 0) AS usual
    FROM (SELECT *, month_start - to_months(unnest(range(1, 13))) AS earlier_month
          FROM months
          WHERE jobs_opened >= 5 AND month_start >= first_month + INTERVAL 12 MONTH) AS later
    LEFT JOIN months AS earlier
        ON earlier.company_name = later.company_name AND earlier.month_start = earlier_month
)
SELECT company_name, month_start, jobs_opened, avg(usual) AS baseline_mean,
       stddev_pop(usual) AS baseline_sd
FROM baselines
GROUP BY ALL
HAVING sum(jobs_opened - usual) > 0
   AND sum(jobs_opened - usual) * sum(jobs_opened - usual)
       > 9 * (12 * sum(usual * usual) - sum(usual) * sum(usual))
