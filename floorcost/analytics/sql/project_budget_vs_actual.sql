-- uses: harmonized_lines, project_total
SELECT *,
       (w_projected - a_budget)::DECIMAL(28, 2) AS overrun,
       CASE WHEN a_budget > 0 THEN overrun::DOUBLE / a_budget::DOUBLE END AS overrun_ratio,
       w_paid / project_usf AS paid_per_usf,
       w_paid / ifnull(nullif(project_desks, 0), 1) AS paid_per_desk
FROM project_total
JOIN (
    SELECT project_uuid,
           sum(a_budget)::DECIMAL(28, 2) AS a_budget,
           sum(s_budget) AS s_budget,
           sum(COLUMNS('^w_'))::DECIMAL(28, 2)
    FROM harmonized_lines
    GROUP BY ALL
) USING (project_uuid)
