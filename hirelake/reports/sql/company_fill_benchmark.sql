SELECT company_name, department, count(*) AS roles_closed,
       sum(days_to_fill) / count(*) AS mean_days,
       CAST(sum(roles_closed) OVER peers - roles_closed AS BIGINT) AS peer_roles,
       (sum(sum(days_to_fill)) OVER peers - sum(days_to_fill)) / nullif(peer_roles, 0)
           AS peer_mean_days,
       rank() OVER (peers ORDER BY mean_days) - 1 AS faster_companies
FROM (${completed_roles})
WHERE company_name IS NOT NULL
GROUP BY company_name, department
WINDOW peers AS (PARTITION BY department)
