WITH snapshots AS (${board_snapshots}),
jobs AS (
    SELECT seen.board_id, job_id, min(seen.fetched_at) AS first_seen,
           max(seen.fetched_at) AS last_seen, min(open_date) AS open_date, max(turn) + 1 AS turn
    FROM (${sightings}) AS seen JOIN snapshots USING (response_id)
    GROUP BY ALL
)
SELECT board_id, job_id, first_seen, last_seen, open_date,
       CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS close_date
FROM jobs LEFT JOIN snapshots USING (board_id, turn)
