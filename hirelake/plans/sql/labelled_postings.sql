-- The cleaned postings with report labels, their filled opening month and their duration.
SELECT * REPLACE (ifnull(department, 'Unknown Department') AS department,
                  ifnull(location, 'Unknown Location') AS location),
       CAST(date_trunc('month', open_date_filled) AS DATE) AS month_start,
       CAST(close_date - open_date AS INTEGER) AS days_to_fill
FROM (${filled_postings})
