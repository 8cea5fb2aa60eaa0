WITH listed AS (SELECT * FROM (${listed_jobs}) WHERE standing)
SELECT * FROM (${listed_labels})
