-- uses: s_latest_revision
SELECT s_latest_revision.*, project_uuid
FROM s_latest_revision
JOIN budgets ON budgets.uuid = budget_uuid
WHERE project_uuid IS NOT NULL
