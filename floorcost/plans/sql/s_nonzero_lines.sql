-- uses: exchange_rate_choice, project_divisors
SELECT budget_uuid, project_uuid, project_total_usf, project_total_desks, cpi, line_item,
       sg_exchange_rate, sg_budget_date,
       budget * sg_exchange_rate / usf AS sg_budget_per_usf,
       budget * sg_exchange_rate / desks AS sg_budget_per_desk,
       currency AS sg_currency
FROM exchange_rate_choice
JOIN project_divisors USING (project_uuid)
WHERE budget * sg_exchange_rate / usf <> 0
