WITH postings AS (
    SELECT * FROM (${clean_postings})
    WHERE COLUMNS(['department', 'location', 'company_name', 'open_date']) IS NOT NULL
)
SELECT job_id, company_name, department, location, open_date,
       (SELECT count(*) FROM postings AS rival
        WHERE rival.department = own.department AND rival.location = own.location
          AND rival.company_name <> own.company_name
          AND own.open_date BETWEEN rival.open_date AND ifnull(rival.close_date, 'infinity'))
           AS rival_postings
FROM postings AS own
