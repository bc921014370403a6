-- uses: w_project_rows
SELECT * EXCLUDE (usf, desks),
       paid / usf AS paid_per_usf, projected / usf AS projected_per_usf,
       paid / desks AS paid_per_desk, projected / desks AS projected_per_desk
FROM (
    SELECT project_uuid, lower(cpi) AS cpi, usf, desks,
           count(*) AS entries,
           ifnull(sum(total_paid_amount), 0)::DECIMAL(28, 2) AS paid,
           ifnull(sum(total_projected_spend), 0)::DECIMAL(28, 2) AS projected
    FROM w_project_rows
    GROUP BY ALL
)
