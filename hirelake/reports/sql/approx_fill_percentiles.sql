SELECT location, len(days) AS roles_closed,
       days[(roles_closed * 50 + 99) // 100] AS p50_days,
       days[(roles_closed * 90 + 99) // 100] AS p90_days,
       days[(roles_closed * 99 + 99) // 100] AS p99_days
FROM (SELECT location, list(days_to_fill ORDER BY days_to_fill) AS days
      FROM (${completed_roles}) GROUP BY ROLLUP (location))
WHERE roles_closed > 0
