-- uses: budget_items
WITH items AS (SELECT project_code, line_item AS item FROM budget_items WHERE line_item <> ''),
baskets AS (SELECT count(DISTINCT project_code) FROM items),
leads AS (
    SELECT *, count(*) OVER (PARTITION BY item_1, item_2) AS lead_count
    FROM (
        SELECT project_code, item AS item_1, NULL AS item_2 FROM items
        UNION ALL
        SELECT project_code, one.item, other.item
        FROM items AS one
        JOIN items AS other USING (project_code)
        WHERE one.item < other.item
    )
)
SELECT lead.item_1, lead.item_2,
       next.item_1 AS consequent,
       count(*) AS support_count,
       support_count / lead.lead_count AS confidence,
       confidence * (FROM baskets) / next.lead_count AS lift
FROM leads AS lead
JOIN leads AS next USING (project_code)
WHERE next.item_2 IS NULL AND consequent <> lead.item_1 AND consequent IS DISTINCT FROM lead.item_2
GROUP BY lead.item_1, lead.item_2, consequent, lead.lead_count, next.lead_count
HAVING support_count >= 3 AND support_count * 200 >= (FROM baskets) AND confidence >= 0.5
