SELECT * FROM (${labelled_postings}) WHERE days_to_fill IS NOT NULL
