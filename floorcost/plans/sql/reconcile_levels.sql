-- uses: cpi_level, project_level
WITH amounts AS (
    SELECT project_uuid, report,
           unnest(['at_budget_line', 'sg_budget', 'jcr_actuals', 'jcr_projected']) AS measure,
           project_total_usf * unnest([
               at_budget_line_per_usf_total, sg_budget_per_usf_total,
               jcr_actuals_per_usf_total, jcr_projected_per_usf_total
           ]) AS amount
    FROM (
        SELECT *, 'cpi' AS report FROM cpi_level
        UNION ALL BY NAME
        SELECT *, 'project' AS report FROM project_level
    )
)
SELECT project_uuid, measure,
       sum(amount) FILTER (report = 'cpi') AS cpi_amount,
       sum(amount) FILTER (report = 'project') AS project_amount,
       ifnull(abs(cpi_amount - project_amount) < 0.005,
              cpi_amount IS NULL AND project_amount IS NULL) AS agrees
FROM amounts
GROUP BY project_uuid, measure
