-- uses: a_lines_project, w_lines_project, s_lines_project
WITH w AS (SELECT COLUMNS('^project_'), max(COLUMNS('_per_')) FROM w_lines_project GROUP BY ALL)
SELECT COLUMNS('^project_'), COLUMNS('_(date|currency)$'), max(COLUMNS('_per_'))
FROM (
    SELECT a.*, COLUMNS('^sg_'), COLUMNS('^jcr_')
    FROM a_lines_project AS a
    LEFT JOIN w USING (project_uuid)
    LEFT JOIN s_lines_project USING (project_uuid)
    UNION ALL BY NAME FROM w ANTI JOIN a_lines_project USING (project_uuid)
    UNION ALL BY NAME FROM s_lines_project ANTI JOIN a_lines_project USING (project_uuid)
)
GROUP BY ALL
