-- uses: a_current_rows, w_project_rows, s_budget_chain, best_quotes, project_divisors
WITH pooled AS (
    SELECT project_uuid, category, description AS item, initial_cost AS a_budget
    FROM a_current_rows
    JOIN project_divisors USING (project_code)
    UNION ALL BY NAME
    SELECT project_uuid, cpi AS category, purchase_item AS item, current_budget AS w_budget,
           total_projected_spend AS w_projected, total_paid_amount AS w_paid
    FROM w_project_rows
    UNION ALL BY NAME
    SELECT project_uuid, cpi AS category, line_item AS item,
           budget * coalesce(line.rate, quote.rate, 1) / usf * usf AS s_budget
    FROM s_budget_chain AS line
    JOIN project_divisors USING (project_uuid)
    LEFT JOIN best_quotes AS quote
        ON rate_date = sg_budget_date::DATE AND from_currency = right(currency, 3)
    WHERE s_budget <> 0
),
cleaned AS (
    SELECT * EXCLUDE (category, item),
           trim(regexp_replace(lower(COLUMNS('^(category|item)$')), '[ _]+', ' ', 'g'), ' ')
    FROM pooled
)
SELECT project_uuid,
       ifnull(nullif(replace(category, 'costs', 'cost'), ''), 'other') AS cpi,
       ifnull(item, '') AS line_item,
       sum(a_budget)::DECIMAL(28, 2) AS a_budget,
       sum(s_budget) AS s_budget,
       sum(COLUMNS('^w_'))::DECIMAL(28, 2)
FROM cleaned
GROUP BY ALL
