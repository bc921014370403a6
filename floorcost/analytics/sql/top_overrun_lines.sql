-- uses: harmonized_lines
SELECT project_uuid,
       row_number() OVER (PARTITION BY project_uuid ORDER BY overrun DESC, cpi, line_item)::INT
           AS position,
       cpi, line_item, a_budget, s_budget, w_projected, overrun,
       overrun::DOUBLE / sum(overrun) OVER (PARTITION BY project_uuid) AS overrun_share
FROM (SELECT *, (w_projected - a_budget)::DECIMAL(28, 2) AS overrun FROM harmonized_lines)
WHERE overrun > 0
QUALIFY position <= 5
