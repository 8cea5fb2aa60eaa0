WITH sound_history AS (FROM raw_history WHERE ifnull(close_date >= open_date, true)),
     sound_current AS (FROM raw_current WHERE ifnull(close_date >= open_date, true)),
     sound AS (
         WITH raw_history AS (FROM sound_history), raw_current AS (FROM sound_current)
         SELECT * FROM (${clean_postings})
     )
SELECT ifnull(department, 'Unknown Department') AS department,
       count(*) AS open_in_silver,
       count(close_date) AS closing_planned,
       count(*) - count(close_date) AS open_in_gold,
       count(*) FILTER (doubtful) AS close_discarded,
       count(*) FILTER (open_date > ${as_of}) AS not_opened_yet
FROM (SELECT *, false AS doubtful FROM sound
      UNION ALL
      SELECT *, true FROM (FROM (${clean_postings}) EXCEPT FROM sound))
WHERE ifnull(close_date, ${as_of}) >= ${as_of}
GROUP BY ALL
