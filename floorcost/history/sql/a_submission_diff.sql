-- uses: a_submission_history, a_translated
WITH steps AS (
    SELECT later.project_code, later.id, earlier.id AS previous_id
    FROM a_submission_history AS later
    JOIN a_submission_history AS earlier
        ON earlier.project_code = later.project_code AND earlier.rn = later.rn + 1
),
costs AS (
    SELECT steps.*, cpi, line_item,
           sum(ifnull(initial_cost, 0)) FILTER (line.id = previous_id)::DECIMAL(28, 2) AS old_cost,
           sum(ifnull(initial_cost, 0)) FILTER (line.id = steps.id)::DECIMAL(28, 2) AS new_cost
    FROM steps
    JOIN a_translated AS line USING (project_code)
    GROUP BY ALL
)
SELECT project_code, id, cpi, line_item, previous_id,
       CASE WHEN old_cost IS NULL THEN 'added'
            WHEN new_cost IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_cost, new_cost,
       (ifnull(new_cost, 0) - ifnull(old_cost, 0))::DECIMAL(28, 2) AS delta
FROM costs
WHERE old_cost IS DISTINCT FROM new_cost
