SELECT * EXCLUDE (source_table, original, inverted),
       count(*) FILTER (source_table = 'raw_history') AS history_rows,
       count(*) FILTER (source_table = 'raw_current') AS current_rows,
       count(DISTINCT original) AS raw_variants, bool_or(inverted) AS close_repaired
FROM (${normalized_postings})
GROUP BY ALL
