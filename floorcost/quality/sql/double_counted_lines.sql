-- uses: line_level
SELECT *, a_budget * (copies - 1) AS a_overcount, w_paid * (copies - 1) AS w_overcount
FROM (
    SELECT project_uuid, cpi, line_item, at_sign_date, at_currency,
           count(*) AS copies,
           max(at_budget_line_per_usf) * max(project_total_usf) AS a_budget,
           max(jcr_actuals_per_usf) * max(project_total_usf) AS w_paid
    FROM line_level
    WHERE at_budget_line_per_usf IS NOT NULL
    GROUP BY ALL
)
WHERE copies >= 2
