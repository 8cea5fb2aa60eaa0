SELECT known_at, listed.* EXCLUDE (landed_at, standing, board_id, fetched_at)
FROM generate_series(TIMESTAMPTZ '2024-06-24 00:00:00+00', TIMESTAMPTZ '2024-07-15 00:00:00+00',
                     INTERVAL 168 HOUR) AS moments (known_at)
JOIN (${listed_postings}) AS listed ON landed_at < known_at
QUALIFY rank() OVER (PARTITION BY known_at, board_id ORDER BY fetched_at DESC, response_id DESC) = 1
