SELECT 'bronze' AS layer, 'raw_history' AS relation_name, count(*) AS row_count FROM raw_history
UNION ALL SELECT 'bronze', 'raw_current', count(*) FROM raw_current
UNION ALL SELECT 'silver', 'clean_postings', count(*) FROM (${clean_postings})
UNION ALL SELECT 'silver', 'open_postings', count(*) FROM (${open_postings})
UNION ALL SELECT 'silver', 'time_to_fill', count(*) FROM (${time_to_fill})
UNION ALL SELECT 'silver', 'monthly_openings', count(*) FROM (${monthly_openings})
UNION ALL SELECT 'silver', 'posting_anomalies', count(*) FROM (${posting_anomalies})
UNION ALL SELECT 'gold', 'roles_overview', count(*) FROM (${roles_overview})
UNION ALL SELECT 'gold', 'monthly_activity', count(*) FROM (${monthly_activity})
UNION ALL SELECT 'gold', 'mean_time_to_fill', count(*) FROM (${mean_time_to_fill})
UNION ALL SELECT 'gold', 'open_roles', count(*) FROM (${open_roles})
