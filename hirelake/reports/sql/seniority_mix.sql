WITH jobs AS (
    SELECT ifnull(department, 'Unknown Department') AS department,
           CAST(year(open_date) AS INTEGER) AS open_year,
           trim(regexp_replace(lower(title), '[\s\p{Z}]+', ' ', 'g'), ' ') AS plain,
           regexp_extract(plain, '^(graduate|trainee|intern|apprentice|junior|jr|senior|sr|lead'
                                 || '|principal|staff)\.? [\pL\pM\p{Nd}_]', 1) AS first_word,
           regexp_matches(plain, '^lead (gen|generation|generator|qualification|abatement)\b')
               OR first_word = 'staff' AND NOT regexp_matches(plain,
                   '\b(engineer|developer|scientist|designer|architect|researcher|product)') AS trade,
           regexp_extract(plain, '(?:[ ,(](graduate|trainee|intern|apprentice|junior|jr|senior|sr)'
                                 || '|(?:[,(] ?| [-–—/] )(lead|principal|staff))'
                                 || '\.?(?:$| ?[,()\[|]| [-–—/] )', ['beside', 'apart']) AS later,
           if(first_word <> '' AND NOT trade, first_word,
              concat(later['beside'], later['apart'])) AS word,
           if(close_date >= open_date, close_date - open_date, NULL) AS duration
    FROM (${job_master_records})
    WHERE title IS NOT NULL AND open_date IS NOT NULL
),
levels AS (
    SELECT department, open_year,
           CASE WHEN word IN ('graduate', 'trainee', 'intern', 'apprentice') THEN 'entry'
                WHEN word IN ('junior', 'jr') THEN 'junior'
                WHEN word IN ('senior', 'sr') THEN 'senior'
                WHEN word = 'lead' THEN 'lead'
                WHEN word IN ('principal', 'staff') THEN 'principal'
                ELSE 'unstated' END AS seniority,
           count(*) AS jobs, avg(duration) AS mean_days_to_fill
    FROM jobs
    GROUP BY ALL
)
SELECT *, jobs / sum(jobs) OVER (PARTITION BY department, open_year) AS job_share FROM levels
