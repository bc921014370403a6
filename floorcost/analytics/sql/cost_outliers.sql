-- uses: category_unit_costs, cost_benchmarks
SELECT project_uuid, own.cpi, own.project_type, unit_cost, p50,
       p25 - 1.5 * (p75 - p25) AS low_fence,
       p75 + 1.5 * (p75 - p25) AS high_fence,
       CASE WHEN unit_cost > high_fence THEN 'high'
            WHEN unit_cost < low_fence AND completed_date IS NOT NULL THEN 'low' END AS side
FROM category_unit_costs AS own
JOIN cost_benchmarks AS peers
    ON own.cpi IS NOT DISTINCT FROM peers.cpi
   AND own.project_type IS NOT DISTINCT FROM peers.project_type
WHERE project_count >= 5 AND side IS NOT NULL
