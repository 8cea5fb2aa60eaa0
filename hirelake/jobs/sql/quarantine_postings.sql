WITH to_check AS (${raw_postings})
SELECT * EXCLUDE (labels, broken) FROM (${rule_checks}) WHERE issues <> ''
