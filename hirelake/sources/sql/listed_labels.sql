-- Each department and office location of the jobs in a relation named "listed".
WITH lists AS (
    SELECT *, CASE json_type(field) WHEN 'ARRAY' THEN json_extract(field, '$[*]')
                                    WHEN 'VARCHAR' THEN [field] END AS entries
    FROM (SELECT response_id, job_position, job_id,
                 unnest(['department', 'location']) AS label_kind,
                 unnest([job -> 'departments', job -> 'offices']) AS field
          FROM listed)
)
SELECT response_id, job_position, label_kind, label_position, job_id,
       ifnull(CASE WHEN json_type(entry) <> 'OBJECT' THEN entry ->> '$'
                   WHEN label_kind = 'department' THEN entry ->> 'name'
                   WHEN json_type(entry, '$.location') = 'VARCHAR' THEN entry ->> 'location'
                   ELSE entry ->> '$.location.name' END, '') AS label
FROM (SELECT *, unnest(entries) AS entry,
             CAST(generate_subscripts(entries, 1) AS INTEGER) AS label_position
      FROM lists)
