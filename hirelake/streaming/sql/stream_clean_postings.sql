SELECT * FROM (${clean_postings})
