-- The jobs of each board's last usable response.
SELECT * EXCLUDE (landed_at, standing, fetched_at) FROM (${listed_postings}) WHERE standing
