-- Each stripped department and location with its number of raw rows, and every rule matching it.
SELECT labels.*, rule_id, canonical_name,
       min(rule_id) OVER (PARTITION BY labels.target_column, label) AS winner
FROM (SELECT target_column, nullif(trim(written, ' '), '') AS label, count(*) AS copies
      FROM (${raw_postings}) UNPIVOT (written FOR target_column IN (department, location))
      GROUP BY ALL) AS labels
JOIN label_rules ON labels.target_column = label_rules.target_column
 AND CASE match_kind WHEN 'prefix' THEN starts_with(lower(label), lower(match_value))
                     WHEN 'contains' THEN contains(lower(label), lower(match_value)) END
