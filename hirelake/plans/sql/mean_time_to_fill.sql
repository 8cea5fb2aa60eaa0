-- Whole-number arithmetic takes halves up without any floating point.
SELECT department,
       CAST((2 * sum(days_to_fill) + count(*)) // (2 * count(*)) AS INTEGER) AS avg_days_to_fill,
       count(*) AS roles_closed
FROM (${labelled_postings})
WHERE days_to_fill IS NOT NULL
GROUP BY ALL
