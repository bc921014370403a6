-- uses: project_divisors
SELECT * FROM job_costs JOIN project_divisors ON project_code = project_id
