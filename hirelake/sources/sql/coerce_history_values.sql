WITH to_parse AS (
    SELECT column_name, raw_value, count(*) AS occurrences
    FROM (${read_history_csv})
    UNPIVOT (raw_value FOR column_name IN (job_id, internal_job_id, open_date, close_date))
    GROUP BY ALL
)
SELECT column_name, raw_value, occurrences,
       if(column_name LIKE '%id', parsed_id, NULL) AS parsed_id,
       if(column_name LIKE '%date', parsed_date, NULL) AS parsed_date
FROM to_parse JOIN (${parsed_values}) USING (raw_value)
