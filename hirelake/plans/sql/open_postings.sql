SELECT * EXCLUDE (open_date_filled) REPLACE (open_date_filled AS open_date)
FROM (${filled_postings})
WHERE (close_date < ${as_of}) IS NOT TRUE
