WITH checks (source, rule, passes) AS (
    SELECT 'floors', 'unknown_project', project_uuid IN (SELECT uuid FROM projects) FROM floors
    UNION ALL
    SELECT 'budgets', 'unknown_project', project_uuid IN (SELECT uuid FROM projects) FROM budgets
    UNION ALL
    SELECT 'a_budgets', 'unknown_project', project_code IN (SELECT id FROM projects) FROM a_budgets
    UNION ALL
    SELECT 'job_costs', 'unknown_project', project_id IN (SELECT id FROM projects) FROM job_costs
    UNION ALL
    SELECT 'revisions', 'unknown_budget', budget_uuid IN (SELECT uuid FROM budgets) FROM revisions
    UNION ALL
    SELECT 'revisions', 'unknown_iteration',
           budget_iteration_uuid IN (SELECT uuid FROM budget_iterations)
    FROM revisions
    UNION ALL
    SELECT 'revision_details', 'unknown_revision', revision_uuid IN (SELECT uuid FROM revisions)
    FROM revision_details
    UNION ALL
    SELECT 'a_budgets', 'no_date', submitted_date IS NOT NULL FROM a_budgets
    UNION ALL
    SELECT 'revisions', 'no_date', created_date IS NOT NULL FROM revisions
    UNION ALL
    SELECT 'floors', 'no_area', floor_usf > 0 FROM floors
    UNION ALL
    SELECT 'projects', 'repeated_key', row_number() OVER (PARTITION BY id) = 1 FROM projects
    UNION ALL
    SELECT 'budget_iterations', 'repeated_key', row_number() OVER (PARTITION BY uuid) = 1
    FROM budget_iterations
    UNION ALL
    SELECT 'fx', 'repeated_key', row_number() OVER (PARTITION BY rate_date, from_currency) = 1
    FROM fx
)
SELECT source, rule, count(*) AS checked_rows, count(*) FILTER (passes IS NOT TRUE) AS bad_rows
FROM checks
GROUP BY ALL
