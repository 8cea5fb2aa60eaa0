SELECT * FROM (${current_listings})
