SELECT rule_id, ifnull(sum(copies), 0)::BIGINT AS matched_rows,
       ifnull(sum(copies) FILTER (winner = rule_id), 0)::BIGINT AS won_rows,
       first(winner ORDER BY copies DESC, winner) FILTER (winner <> rule_id) AS shadowed_by
FROM label_rules
LEFT JOIN (SELECT rule_id, winner, sum(copies) AS copies FROM (${rule_matches}) GROUP BY ALL)
    USING (rule_id)
GROUP BY rule_id
