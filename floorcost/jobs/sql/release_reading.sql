-- uses: line_level, cpi_level, project_level, export_bi_extract
SELECT output, project_uuid, count(*) AS row_count, sum(project_total_usf * per_usf) AS s_budget
FROM (
    SELECT 'line_level' AS output, project_uuid, project_total_usf, sg_cpi_budget_per_usf AS per_usf
    FROM line_level
    UNION ALL
    SELECT 'cpi_level', project_uuid, project_total_usf, sg_budget_per_usf_total FROM cpi_level
    UNION ALL
    SELECT 'project_level', project_uuid, project_total_usf, sg_budget_per_usf_total
    FROM project_level
    UNION ALL
    SELECT 'export_bi_extract', project_uuid, project_total_usf,
           if(measure = 'sg_cpi_budget', per_usf, NULL)
    FROM export_bi_extract
)
GROUP BY ALL
