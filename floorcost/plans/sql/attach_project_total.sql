-- uses: project_divisors
SELECT project_uuid, project_total_usf, project_total_desks, project_code
FROM project_divisors
WHERE project_code IS NOT NULL
