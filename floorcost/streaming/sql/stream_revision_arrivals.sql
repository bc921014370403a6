SELECT uuid AS revision_uuid, budget_uuid, revisions.synced_at,
       count(detail_id) AS timely_lines,
       ifnull(sum(final_cost), 0)::DECIMAL(28, 2) AS timely_total
FROM revisions
LEFT JOIN revision_details AS line
    ON line.revision_uuid = uuid
   AND NOT line._fivetran_deleted
   AND line.synced_at BETWEEN revisions.synced_at - INTERVAL 24 HOURS
                          AND revisions.synced_at + INTERVAL 24 HOURS
GROUP BY ALL
