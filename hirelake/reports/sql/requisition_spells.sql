WITH covering AS (
    SELECT internal_job_id, job_id, open_date, least(close_date, ${as_of}) AS last_day
    FROM (${clean_postings})
    WHERE internal_job_id IS NOT NULL AND open_date <= ${as_of}
),
starts AS (
    SELECT DISTINCT internal_job_id, open_date AS spell_start
    FROM covering AS own
    WHERE NOT EXISTS (FROM covering AS other
                      WHERE other.internal_job_id = own.internal_job_id
                        AND own.open_date - 1 BETWEEN other.open_date AND other.last_day)
)
SELECT starts.internal_job_id,
       CAST(row_number() OVER (PARTITION BY starts.internal_job_id ORDER BY spell_start) AS INTEGER)
           AS spell_number,
       spell_start, max(last_day) AS spell_end, count(*) AS postings,
       count(DISTINCT job_id) AS distinct_jobs
FROM covering
ASOF JOIN starts ON covering.internal_job_id = starts.internal_job_id AND open_date >= spell_start
GROUP BY starts.internal_job_id, spell_start
