WITH spellings AS (
    SELECT column_name, spelling, count(*) AS postings
    FROM (UNPIVOT (${clean_postings}) ON department, location, company_name
          INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY column_name,
                 strip_accents(lower(trim(regexp_replace(spelling, '[\p{Z}\t\r\n]+', ' ', 'g'))))
    ORDER BY postings DESC, spelling) AS standard_spelling
FROM spellings
QUALIFY spelling <> standard_spelling
