WITH cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (${raw_postings}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))
),
frequencies AS (SELECT source_table, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL),
profiled AS (
    SELECT source_table, column_name, column_type = 'VARCHAR' AS is_text
    FROM unnest(['raw_history', 'raw_current']) AS sources (source_table), (DESCRIBE raw_history)
)
SELECT source_table, column_name,
       ifnull(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       ifnull(sum(copies) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(cell) AS distinct_values,
       ifnull(max(copies) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       CAST(max(length(cell)) FILTER (is_text) AS INTEGER) AS max_length
FROM profiled LEFT JOIN frequencies USING (source_table, column_name)
GROUP BY ALL
