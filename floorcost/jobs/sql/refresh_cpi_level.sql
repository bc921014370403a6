-- uses: merge_detail_changes
WITH touched AS (
    SELECT project_uuid
    FROM budgets
    JOIN revisions ON budget_uuid = budgets.uuid
    WHERE project_uuid IS NOT NULL AND revisions.uuid IN (
        SELECT revision_uuid FROM detail_changes
        UNION
        SELECT revision_uuid FROM revision_details SEMI JOIN detail_changes USING (detail_id)
    )
)
SELECT *, project_uuid IN (FROM touched) AS refreshed
FROM (
    WITH revision_details AS (FROM merge_detail_changes)
    FROM ({cpi_level})
)
