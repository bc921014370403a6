-- uses: s_owned_revisions, s_revision_detail_project, project_divisors
SELECT project_uuid, project_total_usf, project_total_desks,
       coalesce(whole.rate, fx.rate, 1) AS sg_exchange_rate,
       sg_budget_date,
       budget * sg_exchange_rate / usf AS sg_budget_per_usf,
       budget * sg_exchange_rate / desks AS sg_budget_per_desk,
       currency AS sg_currency
FROM s_owned_revisions
JOIN s_revision_detail_project AS whole USING (revision_uuid)
JOIN project_divisors USING (project_uuid)
LEFT JOIN fx ON rate_date = sg_budget_date::DATE AND from_currency = right(currency, 3)
WHERE sg_budget_per_usf <> 0
