-- uses: s_budget_chain
SELECT line.*, right(currency, 3) AS currency_code, fx.rate AS published_rate
FROM s_budget_chain AS line
LEFT JOIN fx ON rate_date = sg_budget_date::DATE AND from_currency = right(currency, 3)
