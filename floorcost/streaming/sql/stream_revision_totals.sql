-- uses: merge_detail_changes
SELECT revision_uuid,
       count(*) AS live_lines,
       ifnull(sum(final_cost), 0)::DECIMAL(28, 2) AS final_total,
       ifnull(sum(initial_cost), 0)::DECIMAL(28, 2) AS initial_total
FROM merge_detail_changes
WHERE NOT _fivetran_deleted
GROUP BY ALL
