SELECT DISTINCT * EXCLUDE (source_table, original, inverted) FROM (${normalized_postings})
