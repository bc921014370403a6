-- uses: project_total
SELECT project_uuid,
       project_usf AS project_total_usf,
       project_desks AS project_total_desks,
       project_usf AS usf,
       ifnull(nullif(project_desks, 0), 1) AS desks,
       projects.id AS project_code
FROM project_total
LEFT JOIN projects ON projects.uuid = project_uuid
