SELECT * FROM a_budgets
