WITH snapshots AS (${board_snapshots}),
turns AS (
    SELECT seen.board_id, job_id, turn,
           lead(turn) OVER (PARTITION BY seen.board_id, job_id ORDER BY turn) AS next_turn
    FROM (${sightings}) AS seen JOIN snapshots USING (response_id)
)
SELECT board_id, count(DISTINCT job_id) AS jobs_seen,
       count(*) FILTER (ifnull(next_turn, last_turn + 1) > turn + 1) AS removals,
       count(*) FILTER (next_turn > turn + 1) AS comebacks,
       comebacks / nullif(removals, 0) AS comeback_share
FROM turns
JOIN (SELECT board_id, max(turn) AS last_turn FROM snapshots GROUP BY ALL) USING (board_id)
GROUP BY board_id
