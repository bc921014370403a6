-- uses: project_budget_vs_actual
SELECT *, w_paid / usf AS paid_per_usf, w_paid / ifnull(nullif(desks, 0), 1) AS paid_per_desk
FROM (
    SELECT (3 - bit_count(grouping(territory, market, project_type)))::INT AS level,
           territory, market, project_type,
           count(*) AS project_count,
           sum(project_usf) AS usf,
           sum(project_desks::DECIMAL(28, 2))::DOUBLE AS desks,
           ifnull(sum(a_budget), 0)::DECIMAL(28, 2) AS a_budget,
           ifnull(sum(s_budget), 0) AS s_budget,
           ifnull(sum(w_projected), 0)::DECIMAL(28, 2) AS w_projected,
           ifnull(sum(w_paid), 0)::DECIMAL(28, 2) AS w_paid
    FROM project_budget_vs_actual
    LEFT JOIN projects ON uuid = project_uuid
    GROUP BY ROLLUP (territory, market, project_type)
)
WHERE project_count > 0
