-- uses: s_budget_chain
SELECT * FROM s_budget_chain WHERE rate IS NOT NULL
