-- One row per record of each delivered file, with its fields as a list. Record 1 is the header.
WITH tokens AS (
    SELECT file_id, ends_in_comma, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, csv_text LIKE '%,' AS ends_in_comma,
                 regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                    '("([^"]|"")*("|\z))?[^,\r\n]*(,|\r\n|\r|\n|\z)') AS found
          FROM history_files)
),
cells AS (
    SELECT file_id, place,
           regexp_full_match(token, '"([^"]|"")*') AS unclosed,
           if(unclosed, token, regexp_replace(token, '(,|\r\n|\r|\n)\z', '')) AS written,
           if(written LIKE '"%',
              replace(regexp_replace(written, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
              written) AS cell,
           count(*) FILTER (regexp_matches(token, '[\r\n]\z')) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
    WHERE token <> '' OR ends_in_comma
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) AS record_number,
       list(cell ORDER BY place) AS fields, bool_or(unclosed) AS unclosed
FROM cells
GROUP BY file_id, line
HAVING list(written) <> ['']
