WITH jobs AS (
    SELECT words, CAST(year(open_date) AS INTEGER) AS open_year,
           count(*) OVER (PARTITION BY open_year) AS all_jobs
    FROM (${titled_jobs})
    WHERE open_date IS NOT NULL
),
shares AS (
    SELECT word, open_year, count(*) AS jobs, count(*) / all_jobs AS job_share
    FROM (SELECT unnest(words) AS word, open_year, all_jobs FROM jobs)
    GROUP BY word, open_year, all_jobs
)
SELECT shares.*, shares.job_share / earlier.job_share AS share_ratio
FROM shares
LEFT JOIN shares AS earlier
  ON earlier.word = shares.word AND earlier.open_year = shares.open_year - 1
