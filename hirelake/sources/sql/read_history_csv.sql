SELECT * EXCLUDE (header, standing) FROM (${delivered_records})
