WITH RECURSIVE uses AS (
    SELECT DISTINCT job_id,
           unnest(['requisition ' || internal_job_id, 'page ' || absolute_url]) AS link
    FROM (${clean_postings})
    WHERE job_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT own.job_id, other.job_id AS other_job FROM uses own JOIN uses other USING (link)
),
reached (job_id, origin) AS (
    SELECT job_id, job_id FROM uses
    UNION
    SELECT other_job, origin FROM reached JOIN neighbours USING (job_id) WHERE origin < other_job
)
SELECT job_id, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached
GROUP BY job_id
