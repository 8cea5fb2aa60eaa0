-- Adds the rules' labels, and whether each is broken, to a relation named "to_check".
SELECT *, array_to_string(list_where(labels, broken), ', ') AS issues
FROM (
    SELECT *,
           ['missing job_id', 'missing internal_job_id', 'missing absolute_url', 'missing title',
            'missing department', 'missing location', 'missing company_name', 'missing both dates',
            'close before open', 'missing open date (has close date)', 'negative job_id',
            'negative internal_job_id'] AS labels,
           [id IS NULL FOR id IN [job_id, internal_job_id]]
           || [ifnull(trim(text, ' '), '') = ''
               FOR text IN [absolute_url, title, department, location, company_name]]
           || [ifnull(open_date, close_date) IS NULL,
               (close_date < open_date) IS TRUE,
               open_date IS NULL AND close_date IS NOT NULL]
           || [(id < 0) IS TRUE FOR id IN [job_id, internal_job_id]] AS broken
    FROM to_check
)
