WITH jobs AS (
    SELECT job_id, company_name, open_date,
           list_distinct([spelling[i:i + 2]
                          FOR i IN generate_series(1, greatest(length(spelling) - 2, 1))]) AS pieces
    FROM (SELECT *, lower(title) AS spelling FROM (${job_master_records}))
    WHERE title IS NOT NULL
)
SELECT job_id, other_job_id, shared / (sizes - shared) AS similarity
FROM (SELECT own.job_id, other.job_id AS other_job_id,
             len(list_intersect(own.pieces, other.pieces)) AS shared,
             len(own.pieces) + len(other.pieces) AS sizes
      FROM jobs AS own JOIN jobs AS other USING (company_name)
      WHERE own.job_id < other.job_id AND abs(own.open_date - other.open_date) <= 14)
WHERE 10 * shared >= 7 * (sizes - shared)
