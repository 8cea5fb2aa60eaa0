WITH to_check AS (${flatten_feed_jobs})
SELECT to_timestamp((floor(epoch(fetched_at) / 86400) - days_back) * 86400) AS period_start,
       rule_number, count(*) AS listed_rows, count(*) FILTER (failed) AS failed_rows,
       failed_rows / listed_rows AS failed_share
FROM (SELECT fetched_at, CAST(generate_subscripts(broken, 1) AS INTEGER) AS rule_number,
             unnest(broken) AS failed
      FROM (${rule_checks})), range(7) AS week (days_back)
GROUP BY period_start, rule_number
