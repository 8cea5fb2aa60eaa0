WITH stored AS (${relation_counts}),
     loaded_history AS (${reloaded_history}),
     loaded_current AS (${reloaded_current})
SELECT *
FROM (SELECT 'stored' AS stage, * FROM stored
      UNION ALL
      SELECT 'empty', layer, relation_name, 0 FROM stored
      UNION ALL
      (WITH raw_history AS (FROM loaded_history), raw_current AS (FROM loaded_current)
       SELECT 'reloaded', * FROM (${relation_counts})))
WHERE layer <> 'bronze'
