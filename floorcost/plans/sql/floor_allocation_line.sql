-- uses: line_level, named_floors
SELECT project_uuid, cpi, line_item, at_sign_date, at_currency, sg_budget_date, sg_currency,
       floor_name, floor_usf,
       floor_usf * at_budget_line_per_usf AS a_budget,
       floor_usf * sg_cpi_budget_per_usf AS s_budget,
       floor_usf * jcr_budget_line_per_usf AS w_budget,
       floor_usf * jcr_invoiced_amount_per_usf AS w_invoiced,
       floor_usf * jcr_expense_report_per_usf AS w_expense,
       floor_usf * jcr_actuals_per_usf AS w_paid,
       floor_usf * jcr_projected_per_usf AS w_projected
FROM line_level
JOIN named_floors USING (project_uuid)
