-- uses: project_total, s_latest_revision, s_budget_chain, s_nonzero_lines
SELECT uuid AS budget_uuid, project_uuid,
       CASE WHEN project_usf IS NULL THEN 'no_area'
            WHEN uuid NOT IN (SELECT budget_uuid FROM revisions) THEN 'no_revision'
            WHEN uuid NOT IN (SELECT budget_uuid FROM s_latest_revision) THEN 'latest_deleted'
            WHEN uuid NOT IN (SELECT budget_uuid FROM s_budget_chain) THEN 'no_lines'
            ELSE 'zero_value' END AS reason,
       (SELECT count(*) FROM revisions
        WHERE revisions.budget_uuid = budgets.uuid AND NOT _fivetran_deleted) AS live_revisions
FROM budgets
LEFT JOIN project_total USING (project_uuid)
WHERE uuid NOT IN (SELECT budget_uuid FROM s_nonzero_lines)
