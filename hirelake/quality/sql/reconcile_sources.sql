SELECT job_id, count(*) FILTER (source_table = 'raw_history') AS history_rows,
       count(*) FILTER (source_table = 'raw_current') AS current_rows,
       max(close_date) FILTER (source_table = 'raw_history') AS last_close,
       if(history_rows = 0, 'current_only',
          if(last_close < ${as_of}, 'closed', 'open')
          || if(current_rows > 0, '_listed', '_unlisted')) AS status
FROM (SELECT DISTINCT * EXCLUDE (original, inverted) FROM (${normalized_postings}))
WHERE job_id IS NOT NULL
GROUP BY job_id
