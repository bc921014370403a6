-- uses: line_level, cpi_level, project_level
SELECT 'line_level' AS report, count(*) AS row_count, count(DISTINCT project_uuid) AS project_count,
       ifnull(sum(project_total_usf * jcr_actuals_per_usf), 0) AS paid_total
FROM line_level
UNION ALL
SELECT 'cpi_level', count(*), count(DISTINCT project_uuid),
       ifnull(sum(project_total_usf * jcr_actuals_per_usf_total), 0)
FROM cpi_level
UNION ALL
SELECT 'project_level', count(*), count(DISTINCT project_uuid),
       ifnull(sum(project_total_usf * jcr_actuals_per_usf_total), 0)
FROM project_level
