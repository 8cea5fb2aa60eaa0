-- The first listing of each job id in each usable response.
SELECT DISTINCT ON (response_id, job_id) *
FROM (${flatten_feed_jobs})
WHERE job_id IS NOT NULL
ORDER BY job_position
