SELECT * FROM (${monthly_activity})
