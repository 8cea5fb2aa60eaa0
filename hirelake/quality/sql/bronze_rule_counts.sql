-- A made-up row of nulls per table, which is not counted, keeps the rules of an empty table.
WITH to_check AS (
    SELECT *, true AS counted FROM (${raw_postings})
    UNION ALL BY NAME
    SELECT unnest(['raw_history', 'raw_current']) AS source_table, false AS counted
)
SELECT source_table, rule_number, issue, count(*) FILTER (counted AND failed) AS failed_rows,
       avg(failed::INTEGER) FILTER (counted) AS failed_share
FROM (SELECT source_table, counted, CAST(generate_subscripts(labels, 1) AS INTEGER) AS rule_number,
             unnest(labels) AS issue, unnest(broken) AS failed
      FROM (${rule_checks}))
GROUP BY ALL
