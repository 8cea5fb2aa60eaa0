SELECT month_start, horizon_days, count(*) FILTER (old_enough) AS eligible,
       count(*) FILTER (old_enough AND days_to_fill <= horizon_days) AS closed_within,
       closed_within / nullif(eligible, 0) AS fill_rate
FROM (SELECT *, open_date + horizon_days <= ${as_of} AS old_enough
      FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM (${labelled_postings}))
      WHERE open_date <= ${as_of})
GROUP BY month_start, horizon_days
