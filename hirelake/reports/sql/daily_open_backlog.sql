SELECT department, calendar_date,
       count(*) FILTER (open_date = calendar_date) AS opened,
       count(*) FILTER (close_date = calendar_date) AS closed,
       count(*) FILTER (open_date <= calendar_date AND (close_date <= calendar_date) IS NOT TRUE)
           AS backlog
FROM (SELECT department, open_date, close_date,
             ${as_of} - CAST(unnest(range(366)) AS INTEGER) AS calendar_date
      FROM (${labelled_postings})
      WHERE open_date IS NOT NULL)
GROUP BY ALL
