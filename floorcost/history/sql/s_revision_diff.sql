-- uses: s_translated
WITH steps AS (
    SELECT budget_uuid, uuid AS revision_uuid,
           lag(uuid) OVER (PARTITION BY budget_uuid ORDER BY created_date NULLS LAST, uuid)
               AS previous_revision_uuid
    FROM revisions
    WHERE NOT _fivetran_deleted
    QUALIFY previous_revision_uuid IS NOT NULL
),
costs AS (
    SELECT budget_uuid, sides.revision_uuid, cpi, lower(cost_description) AS line_item,
           previous_revision_uuid,
           sum(ifnull(final_cost, 0)) FILTER (side = previous_revision_uuid)::DECIMAL(28, 2)
               AS old_cost,
           sum(ifnull(final_cost, 0)) FILTER (side = sides.revision_uuid)::DECIMAL(28, 2)
               AS new_cost
    FROM (SELECT *, unnest([revision_uuid, previous_revision_uuid]) AS side FROM steps) AS sides
    JOIN s_translated AS line ON line.revision_uuid = side AND NOT _fivetran_deleted
    GROUP BY ALL
)
SELECT * EXCLUDE (old_cost, new_cost),
       CASE WHEN old_cost IS NULL THEN 'added'
            WHEN new_cost IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_cost, new_cost,
       (ifnull(new_cost, 0) - ifnull(old_cost, 0))::DECIMAL(28, 2) AS delta
FROM costs
WHERE old_cost IS DISTINCT FROM new_cost
