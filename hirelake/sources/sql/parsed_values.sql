-- Reads each distinct raw_value of a relation named "to_parse" as an id and as a date.
WITH parts AS (
    SELECT raw_value, trim(raw_value, ' ') AS text,
           regexp_extract(text, '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                          ['sign', 'whole', 'fraction', 'exponent']) AS number,
           regexp_replace(text, '[T ]([01]\d|2[0-3]):[0-5]\d(:([0-5]\d|60)(\.\d+)?)?'
                                || '(Z|[+-]\d\d(:?\d\d)?)?$', '') AS day
    FROM (SELECT DISTINCT raw_value FROM to_parse WHERE raw_value IS NOT NULL)
),
candidates AS (
    SELECT raw_value, number.sign AS sign, number.whole || number.fraction AS written,
           ltrim(written, '0') AS digits,
           len(digits) - len(number.fraction) + ifnull(TRY_CAST(number.exponent AS DOUBLE), 0)
               AS point,
           CAST(least(greatest(point, 0), 30) AS INTEGER) AS width,
           CASE WHEN day SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(day, '%Y-%m-%d')
                WHEN day SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(day, '%Y/%m/%d')
                WHEN day SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(day, '%m/%d/%Y')
           END::DATE AS read_day
    FROM parts
)
SELECT raw_value,
       CASE WHEN written = '' THEN NULL
            WHEN digits = '' THEN 0
            WHEN rtrim(digits[width + 1:], '0') = ''
                THEN TRY_CAST(sign || rpad(digits, width, '0') AS BIGINT) END AS parsed_id,
       if(read_day BETWEEN '1677-09-22' AND '2262-04-11', read_day, NULL) AS parsed_date
FROM candidates
