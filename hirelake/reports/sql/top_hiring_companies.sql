SELECT department, open_year,
       CAST(row_number() OVER (market ORDER BY jobs_opened DESC, company_name) AS INTEGER)
           AS company_rank,
       company_name, jobs_opened, jobs_opened / sum(jobs_opened) OVER market AS market_share
FROM (SELECT department, CAST(year(open_date) AS INTEGER) AS open_year, company_name,
             count(DISTINCT job_id) AS jobs_opened
      FROM (${labelled_postings})
      WHERE job_id IS NOT NULL AND company_name IS NOT NULL AND open_date IS NOT NULL
      GROUP BY ALL)
WINDOW market AS (PARTITION BY department, open_year)
QUALIFY company_rank <= 10
