-- uses: s_revision_history
WITH stages AS (
    SELECT budget_uuid, stage_name, min(rn) AS place, arg_min(total, rn) AS total
    FROM s_revision_history
    WHERE live AND valid_from IS NOT NULL AND stage_name IS NOT NULL AND total > 0
    GROUP BY ALL
)
SELECT from_stage, stage_name AS to_stage,
       count(*) AS budget_count,
       count(*) FILTER (total > earlier_total) AS grown_count,
       median(total::DOUBLE / earlier_total::DOUBLE) AS median_ratio
FROM (
    SELECT *, lag(stage_name) OVER in_time AS from_stage, lag(total) OVER in_time AS earlier_total
    FROM stages
    WINDOW in_time AS (PARTITION BY budget_uuid ORDER BY place DESC)
)
WHERE from_stage IS NOT NULL
GROUP BY ALL
