SELECT *, row_count > 0 AS has_rows
FROM (${relation_counts})
WHERE relation_name NOT IN ('open_postings', 'time_to_fill', 'monthly_openings')
