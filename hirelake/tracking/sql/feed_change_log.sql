WITH snapshots AS (${board_snapshots}),
seen AS (
    SELECT snapshots.board_id, turn, job_id,
           [title, department, location, CAST(open_date AS VARCHAR)] AS watched
    FROM (${sightings}) JOIN snapshots USING (response_id)
),
compared AS (
    SELECT board_id, turn, job_id, earlier.watched AS was, seen.watched AS now
    FROM seen
    FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM seen) AS earlier
    USING (board_id, turn, job_id)
)
SELECT response_id, job_id, board_id, fetched_at,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'edited' END
           AS change_kind,
       if(change_kind = 'edited',
          array_to_string(list_filter(['title', 'department', 'location', 'open_date'],
                                      lambda name, i: was[i] IS DISTINCT FROM now[i]), ', '),
          NULL) AS changed_columns
FROM compared JOIN snapshots USING (board_id, turn)
WHERE was IS DISTINCT FROM now
