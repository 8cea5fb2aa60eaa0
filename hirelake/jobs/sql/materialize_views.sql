SELECT relation_name, CAST(year(opened) AS INTEGER) AS open_year, count(*) AS row_count
FROM (
    SELECT 'clean_postings' AS relation_name, open_date AS opened FROM (${clean_postings})
    UNION ALL SELECT 'open_postings', open_date FROM (${open_postings})
    UNION ALL SELECT 'time_to_fill', open_date FROM (${time_to_fill})
    UNION ALL SELECT 'monthly_openings', month_start FROM (${monthly_openings})
    UNION ALL SELECT 'posting_anomalies', open_date FROM (${posting_anomalies})
    UNION ALL SELECT 'roles_overview', NULL FROM (${roles_overview})
    UNION ALL SELECT 'monthly_activity', month_start FROM (${monthly_activity})
    UNION ALL SELECT 'mean_time_to_fill', NULL FROM (${mean_time_to_fill})
    UNION ALL SELECT 'open_roles', open_date FROM (${open_roles})
)
GROUP BY ALL
