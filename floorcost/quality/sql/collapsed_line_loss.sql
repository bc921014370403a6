-- uses: a_project_rows, w_project_rows
WITH amounts (source, project_uuid, cpi, line_item, at_sign_date, at_currency, amount) AS (
    SELECT 'A', project_uuid, cpi, line_item, signed_off_date, currency, initial_cost
    FROM a_project_rows
    UNION ALL
    SELECT 'W', project_uuid, cpi, lower(purchase_item), NULL, NULL, total_paid_amount
    FROM w_project_rows
)
SELECT * EXCLUDE (amount),
       count(amount) AS line_count,
       sum(amount)::DECIMAL(28, 2) AS total,
       max(amount)::DECIMAL(28, 2) AS kept,
       (sum(amount) - max(amount))::DECIMAL(28, 2) AS lost
FROM amounts
GROUP BY ALL
HAVING line_count >= 2
