-- uses: harmonized_lines
WITH categories AS (
    SELECT project_uuid, cpi,
           ifnull(
               if(project_uuid IN (SELECT project_uuid FROM harmonized_lines
                                   WHERE a_budget IS NOT NULL),
                  sum(a_budget), round(sum(s_budget)::DECIMAL(32, 6), 2)),
               0
           )::DECIMAL(28, 2) AS budget,
           ifnull(sum(w_paid), 0)::DECIMAL(28, 2) AS paid,
           greatest(sum(w_projected), paid)::DECIMAL(28, 2) AS committed
    FROM harmonized_lines
    WHERE project_uuid IN (SELECT uuid FROM projects WHERE completed_date IS NULL)
    GROUP BY project_uuid, cpi
)
SELECT *,
       greatest(budget, committed) AS at_completion,
       (at_completion - paid)::DECIMAL(28, 2) AS to_complete,
       (at_completion - budget)::DECIMAL(28, 2) AS overrun
FROM categories
