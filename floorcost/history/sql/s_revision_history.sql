-- uses: revisions_with_totals
SELECT version.uuid AS revision_uuid, budget_uuid,
       row_number() OVER newest_first::INT AS rn,
       created_date AS valid_from,
       lag(created_date) OVER newest_first AS valid_to,
       live, stage_name, total,
       (total - lead(total) OVER newest_first)::DECIMAL(28, 2) AS total_change
FROM revisions_with_totals AS version
LEFT JOIN (SELECT DISTINCT * FROM budget_iterations) AS stage ON stage.uuid = budget_iteration_uuid
WINDOW newest_first AS (
    PARTITION BY budget_uuid ORDER BY created_date DESC NULLS FIRST, version.uuid DESC
)
