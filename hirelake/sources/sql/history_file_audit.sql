SELECT file_id, board_id, status, len(kept) AS data_records,
       len([1 FOR record IN kept IF len(record) < len(header)]) AS short_records,
       len([1 FOR record IN kept IF len(record) > len(header)]) AS long_records,
       CAST(if(status = 'accepted', 9 - len(header), NULL) AS INTEGER) AS absent_columns
FROM (SELECT *, if(status = 'accepted', data, NULL) AS kept FROM (${inspected_files}))
