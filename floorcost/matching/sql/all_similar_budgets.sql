-- uses: budget_items
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY project_code) AS size FROM budget_items QUALIFY size >= 5
)
SELECT a.project_code AS code_a, b.project_code AS code_b,
       count(*) AS shared_items,
       shared_items / (a.size + b.size - shared_items) AS jaccard
FROM items AS a
JOIN items AS b ON a.line_item = b.line_item AND a.project_code < b.project_code
GROUP BY code_a, code_b, a.size, b.size
HAVING jaccard >= 0.6
