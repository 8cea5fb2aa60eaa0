SELECT department, location, count(*) AS total_roles,
       count(*) - count(close_date) AS currently_open, count(close_date) AS closed_roles
FROM (${labelled_postings})
GROUP BY ALL
