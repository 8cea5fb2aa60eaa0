-- The jobs that have a title, with its distinct words.
SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS words
FROM (${job_master_records})
WHERE title IS NOT NULL
