WITH texts AS (
    UNPIVOT (${clean_postings}) ON absolute_url, title, department, location, company_name
    INTO NAME column_name VALUE content
),
faults AS (
    SELECT column_name, unnest([
        if(regexp_matches(content, '^[\p{Z}\t\r\n]|[\p{Z}\t\r\n]$'), 'outer white space', NULL),
        if(contains(content, chr(9)), 'tab', NULL),
        if(regexp_matches(content, '[\x{a0}\x{2007}\x{202f}]'), 'no-break space', NULL),
        if(contains(content, '  '), 'doubled space', NULL),
        if(regexp_matches(content, '[\r\n]'), 'line break', NULL),
        if(regexp_matches(content, '[\x{300}-\x{36f}]'), 'decomposed accent', NULL),
        if(content IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                       '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
           'missing-value token', NULL),
        if(length(content) > 500, 'overlong', NULL)]) AS fault
    FROM texts
)
SELECT column_name, fault, count(*) AS postings FROM faults WHERE fault IS NOT NULL GROUP BY ALL
