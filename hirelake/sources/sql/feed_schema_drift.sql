SELECT field.key AS field_name,
       CASE WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT board_id) AS board_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (${listed_jobs}), json_each(job) AS field
GROUP BY ALL
