WITH RECURSIVE entries AS (
    SELECT project_id, supplier_id,
           current_budget::DOUBLE AS budget, total_projected_spend::DOUBLE AS projected
    FROM job_costs
    WHERE project_id IS NOT NULL AND supplier_id IS NOT NULL AND budget > 0 AND projected > 0
),
indexes (sweep, supplier_id, price_index) AS (
    SELECT DISTINCT 0, supplier_id, 1::DOUBLE FROM entries
    UNION ALL
    SELECT sweep + 1, supplier_id, sum(projected) / sum(budget * factor)
    FROM entries
    JOIN (
        SELECT sweep, project_id, sum(projected) / sum(budget * price_index) AS factor
        FROM entries
        JOIN indexes USING (supplier_id)
        WHERE sweep < 10
        GROUP BY ALL
    ) USING (project_id)
    GROUP BY sweep, supplier_id
)
SELECT supplier_id,
       count(DISTINCT project_id) AS project_count,
       sum(projected) / sum(budget) AS raw_ratio,
       price_index
FROM entries
JOIN indexes USING (supplier_id)
WHERE sweep = 10
GROUP BY ALL
