-- uses: line_level, a_current_rows, project_divisors
SELECT *, (report_total - source_total)::DECIMAL(28, 2) AS difference, difference = 0 AS balanced
FROM (
    SELECT project_uuid, ifnull(sum(initial_cost), 0)::DECIMAL(28, 2) AS source_total
    FROM a_current_rows
    JOIN project_divisors USING (project_code)
    GROUP BY ALL
)
JOIN (
    SELECT project_uuid,
           ifnull(fsum(at_budget_line_per_usf * project_total_usf), 0)::DECIMAL(28, 2)
               AS report_total
    FROM line_level
    GROUP BY ALL
) USING (project_uuid)
