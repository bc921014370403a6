-- uses: project_level, named_floors
SELECT project_uuid, floor_name, floor_usf, floor_desks,
       floor_usf * at_budget_line_per_usf_total AS a_budget_by_usf,
       floor_usf * sg_budget_per_usf_total AS s_budget_by_usf,
       floor_usf * jcr_actuals_per_usf_total AS paid_by_usf,
       floor_usf * jcr_projected_per_usf_total AS projected_by_usf,
       floor_desks * at_budget_line_per_desk_total AS a_budget_by_desk,
       floor_desks * sg_budget_per_desk_total AS s_budget_by_desk,
       floor_desks * jcr_actuals_per_desk_total AS paid_by_desk,
       floor_desks * jcr_projected_per_desk_total AS projected_by_desk
FROM project_level
JOIN named_floors USING (project_uuid)
