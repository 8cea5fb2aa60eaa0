SELECT company_name,
       CASE WHEN age >= 180 THEN '180+' WHEN age >= 90 THEN '90-179' WHEN age >= 60 THEN '60-89'
            WHEN age >= 30 THEN '30-59' WHEN age >= 0 THEN '0-29' ELSE 'future' END AS age_band,
       count(*) AS role_count, CAST(max(age) AS INTEGER) AS oldest_days,
       role_count / sum(role_count) OVER (PARTITION BY company_name) AS company_share
FROM (SELECT *, ${as_of} - open_date AS age FROM (${open_roles}))
GROUP BY company_name, age_band
