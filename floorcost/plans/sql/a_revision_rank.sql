SELECT project_code, id, submitted_date, row_number() OVER newest_first AS rn
FROM a_budgets
WINDOW newest_first AS (PARTITION BY project_code ORDER BY submitted_date DESC NULLS FIRST, id DESC)
