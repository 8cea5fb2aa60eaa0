SELECT department, open_year, len(days) AS roles_closed,
       days[(roles_closed * 25 + 99) // 100] AS p25_days,
       days[(roles_closed * 50 + 99) // 100] AS p50_days,
       days[(roles_closed * 75 + 99) // 100] AS p75_days,
       days[(roles_closed * 90 + 99) // 100] AS p90_days, days[-1] AS max_days
FROM (SELECT department, CAST(year(open_date) AS INTEGER) AS open_year,
             list(days_to_fill ORDER BY days_to_fill) AS days
      FROM (${completed_roles}) GROUP BY ALL)
