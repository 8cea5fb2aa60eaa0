SELECT * EXCLUDE (response_id, job_position, board_id) FROM (${current_listings})
