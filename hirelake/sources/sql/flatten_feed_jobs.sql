SELECT * EXCLUDE (landed_at, standing) FROM (${listed_postings})
