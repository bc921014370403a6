-- uses: category_unit_costs
SELECT project_type, cpi,
       count(*) AS project_count,
       avg(unit_cost) AS mean_cost,
       quantile_cont(unit_cost, 0.25) AS p25,
       quantile_cont(unit_cost, 0.5) AS p50,
       quantile_cont(unit_cost, 0.75) AS p75
FROM category_unit_costs
WHERE completed_date IS NOT NULL
GROUP BY ALL
