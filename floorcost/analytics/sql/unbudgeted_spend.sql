-- uses: harmonized_lines
WITH lines AS (
    SELECT *,
           ifnull(a_budget::DOUBLE, s_budget) AS budget,
           budget IS NULL AND w_paid IS NOT NULL AS unbudgeted,
           budget IS NOT NULL AND w_paid IS NULL AND w_projected IS NULL AS unspent
    FROM harmonized_lines
)
SELECT project_uuid, cpi,
       count(*) FILTER (unbudgeted) AS unbudgeted_lines,
       ifnull(sum(w_paid) FILTER (unbudgeted), 0)::DECIMAL(28, 2) AS unbudgeted_paid,
       count(*) FILTER (unspent) AS unspent_lines,
       ifnull(sum(budget) FILTER (unspent), 0) AS unspent_budget
FROM lines
WHERE (unbudgeted OR unspent)
  AND project_uuid IN (SELECT project_uuid FROM lines WHERE budget IS NOT NULL)
GROUP BY ALL
