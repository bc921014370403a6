-- uses: a_current_rows, attach_project_total
WITH amounts (source, project_code, amount) AS (
    SELECT 'A', project_code, initial_cost FROM a_current_rows
    UNION ALL SELECT 'W', project_id, total_paid_amount FROM job_costs
)
SELECT source, project_code,
       CASE WHEN project_code IS NULL THEN 'no_code'
            WHEN project_code NOT IN (SELECT id FROM projects) THEN 'unknown_code'
            WHEN project_code NOT IN (SELECT id FROM projects JOIN floors ON uuid = project_uuid)
                THEN 'no_floors'
            ELSE 'no_area' END AS reason,
       count(*) AS row_count,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM amounts
ANTI JOIN attach_project_total USING (project_code)
GROUP BY source, project_code
