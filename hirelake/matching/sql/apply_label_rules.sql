WITH winners AS (SELECT * FROM (${rule_matches}) WHERE rule_id = winner)
SELECT job_id,
       department_raw, ifnull(team.canonical_name, department_raw) AS department,
       team.rule_id AS department_rule_id,
       location_raw, ifnull(place.canonical_name, location_raw) AS location,
       place.rule_id AS location_rule_id
FROM (SELECT job_id, nullif(trim(department, ' '), '') AS department_raw,
             nullif(trim(location, ' '), '') AS location_raw
      FROM (${raw_postings}))
LEFT JOIN winners AS team ON team.target_column = 'department' AND team.label = department_raw
LEFT JOIN winners AS place ON place.target_column = 'location' AND place.label = location_raw
