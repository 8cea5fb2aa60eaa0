SELECT *, CAST(year(open_date) AS INTEGER) AS open_year FROM (${clean_postings})
