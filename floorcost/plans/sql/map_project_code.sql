SELECT project_id AS project_code, cpi,
       lower(purchase_item) AS line_item,
       invoiced_amount AS jcr_invoiced_amount,
       expense_report AS jcr_expense_report,
       current_budget AS jcr_budget_line,
       total_paid_amount AS jcr_actuals,
       total_projected_spend AS jcr_projected,
       projects.uuid AS project_uuid
FROM job_costs
JOIN projects ON projects.id = project_id
