SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (kind = 'ok') AS ok_responses,
       count(*) FILTER (kind = 'empty') AS empty_responses,
       count(*) FILTER (kind NOT IN ('ok', 'empty', 'late')) AS failed_responses,
       count(*) FILTER (kind = 'late') AS late_responses,
       ifnull(sum(jobs_listed) FILTER (kind = 'ok'), 0)::BIGINT AS jobs_listed
FROM (SELECT *,
             if(epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000, 'late', outcome) AS kind
      FROM (${feed_response_audit})
      JOIN (SELECT DISTINCT response_id, landed_at FROM board_responses) USING (response_id))
GROUP BY ALL
