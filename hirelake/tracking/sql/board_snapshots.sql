-- The usable responses, numbered within their board.
SELECT response_id, board_id, fetched_at,
       row_number() OVER (PARTITION BY board_id ORDER BY fetched_at, response_id) AS turn
FROM (${feed_response_audit})
WHERE outcome = 'ok'
