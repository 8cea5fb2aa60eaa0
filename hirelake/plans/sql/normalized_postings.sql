-- Every raw row after cleaning, repeats included, with the row it came from as "original".
WITH stripped AS (
    SELECT source_table,
           (job_id, internal_job_id, absolute_url, title, department, location, company_name,
            open_date, close_date) AS original,
           coalesce(close_date < open_date, false) AS inverted,
           job_id, internal_job_id,
           nullif(trim(COLUMNS('^(absolute_url|title|department|location|company_name)$'), ' '), '')
               AS '\1',
           open_date, close_date
    FROM (${raw_postings})
)
SELECT * REPLACE (
    coalesce(list_filter(['Data', 'Engineering', 'Product', 'Marketing', 'Sales', 'Operations'],
                         lambda name: starts_with(lower(department), lower(name)))[1],
             department) AS department,
    coalesce(list_filter(['South Africa', 'Netherlands'],
                         lambda name: contains(lower(location), lower(name)))[1],
             location) AS location,
    if(inverted, NULL, close_date) AS close_date)
FROM stripped
