-- The typed records of the last accepted delivery of each file.
WITH records AS (SELECT * FROM (${delivered_records}) WHERE standing),
to_parse AS (
    SELECT unnest([job_id, internal_job_id, open_date, close_date]) AS raw_value FROM records
),
parsed AS (${parsed_values})
SELECT file_id, public_id.parsed_id AS job_id, internal_id.parsed_id AS internal_job_id,
       if('absolute_url' IN header, ifnull(absolute_url, ''), NULL) AS absolute_url,
       if('title' IN header, ifnull(title, ''), NULL) AS title,
       if('department' IN header, ifnull(department, ''), NULL) AS department,
       if('location' IN header, ifnull(location, ''), NULL) AS location,
       if('company_name' IN header, ifnull(company_name, ''), NULL) AS company_name,
       opened.parsed_date AS open_date, closed.parsed_date AS close_date
FROM records
LEFT JOIN parsed public_id ON public_id.raw_value = records.job_id
LEFT JOIN parsed internal_id ON internal_id.raw_value = records.internal_job_id
LEFT JOIN parsed opened ON opened.raw_value = records.open_date
LEFT JOIN parsed closed ON closed.raw_value = records.close_date
