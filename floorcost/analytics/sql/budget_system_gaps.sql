-- uses: harmonized_lines
WITH categories AS (
    SELECT project_uuid, cpi, sum(a_budget)::DECIMAL(28, 2) AS a_budget, sum(s_budget) AS s_budget
    FROM harmonized_lines
    GROUP BY ALL
)
SELECT *,
       CASE WHEN s_budget IS NULL AND a_budget IS NOT NULL THEN 'only_a'
            WHEN a_budget IS NULL AND s_budget IS NOT NULL THEN 'only_s'
            WHEN abs(a_budget - s_budget) > 0.0005 + abs(a_budget) / 10 THEN 'differs' END AS gap
FROM categories
WHERE gap IS NOT NULL
  AND project_uuid IN (SELECT project_uuid FROM categories WHERE a_budget IS NOT NULL)
  AND project_uuid IN (SELECT project_uuid FROM categories WHERE s_budget IS NOT NULL)
