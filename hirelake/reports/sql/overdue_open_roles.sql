WITH limits AS (
    SELECT department, location, count(*) AS peers,
           list(days_to_fill ORDER BY days_to_fill)[(count(*) * 9 + 9) // 10] AS days
    FROM (${completed_roles})
    GROUP BY ROLLUP (department, location)
)
SELECT roles.*, CAST(${as_of} - open_date AS INTEGER) AS age_days,
       coalesce(near.days, wider.days, everyone.days) AS limit_days,
       CASE WHEN near.peers > 0 THEN 'department_location' WHEN wider.peers > 0 THEN 'department'
            ELSE 'all' END AS peer_level
FROM (${open_roles}) AS roles
LEFT JOIN limits AS near
    ON near.department = roles.department AND near.location = roles.location AND near.peers >= 20
LEFT JOIN limits AS wider
    ON wider.department = roles.department AND wider.location IS NULL AND wider.peers >= 20
JOIN limits AS everyone ON everyone.department IS NULL
WHERE age_days > limit_days
