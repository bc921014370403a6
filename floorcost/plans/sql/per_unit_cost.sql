-- uses: a_current_rows, project_divisors
SELECT project_uuid, id, initial_cost, project_total_usf, project_total_desks,
       initial_cost / usf AS cost_per_usf,
       initial_cost / desks AS cost_per_desk
FROM a_current_rows
JOIN project_divisors USING (project_code)
