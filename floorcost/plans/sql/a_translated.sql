SELECT *,
       ifnull(category.replace('_', ' ').upper().replace('COSTS', 'COST'), 'OTHER') AS cpi,
       lower(description) AS line_item
FROM a_budgets
