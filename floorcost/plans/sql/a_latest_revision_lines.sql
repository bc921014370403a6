-- uses: a_revision_rank
SELECT a_budgets.*
FROM a_budgets
JOIN (SELECT id FROM a_revision_rank WHERE rn = 1) USING (id)
