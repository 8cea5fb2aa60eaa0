WITH to_check AS (${clean_postings}),
checked AS (${rule_checks}),
worst AS (
    SELECT DISTINCT ON (company) company_name AS company, issue, count(*) AS breaches
    FROM (SELECT company_name, generate_subscripts(labels, 1) AS rule_number,
                 unnest(labels) AS issue, unnest(broken) AS failed
          FROM checked)
    WHERE failed
    GROUP BY company, issue, rule_number
    ORDER BY breaches DESC, rule_number
)
SELECT company_name, count(*) AS postings, count(*) FILTER (issues <> '') AS flagged_postings,
       flagged_postings / postings AS flagged_share,
       issue AS top_issue, ifnull(breaches, 0) AS top_issue_rows
FROM checked LEFT JOIN worst ON company_name IS NOT DISTINCT FROM company
GROUP BY company_name, issue, breaches
