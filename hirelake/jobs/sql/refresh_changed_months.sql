WITH old_report AS (${monthly_openings}),
reloaded AS (${reloaded_current}),
new_report AS (WITH raw_current AS (FROM reloaded) SELECT * FROM (${monthly_openings})),
differences AS (
    (FROM old_report EXCEPT FROM new_report) UNION (FROM new_report EXCEPT FROM old_report)
)
SELECT *, month_start IN (SELECT month_start FROM differences) AS month_changed FROM new_report
