-- Each delivery with its header, its data records and its status.
SELECT file_id, board_id, file_name, delivered_at, records[1] AS header, records[2:] AS data,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN list_unique(header) < len(header)
              OR NOT list_has_all(['job_id', 'internal_job_id', 'absolute_url', 'title',
                                   'department', 'location', 'company_name', 'open_date',
                                   'close_date'], header) THEN 'bad_header'
            WHEN unclosed THEN 'open_quote'
            ELSE 'accepted' END AS status
FROM history_files
LEFT JOIN (SELECT file_id, list(fields ORDER BY record_number) AS records,
                  bool_or(unclosed) AS unclosed
           FROM (${csv_records}) GROUP BY file_id) USING (file_id)
