-- uses: revisions_with_totals
WITH saves AS (
    SELECT *,
           total - lag(total, 1, 0) OVER in_time AS change,
           (created_date <= lag(created_date) OVER in_time + INTERVAL 1 HOUR) IS NOT TRUE AS starts
    FROM revisions_with_totals
    WHERE live AND created_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY budget_uuid ORDER BY created_date, uuid)
)
SELECT budget_uuid, session,
       min(created_date) AS started_at,
       max(created_date) AS ended_at,
       count(*) AS saves,
       last(uuid ORDER BY created_date, uuid) AS last_revision_uuid,
       last(total ORDER BY created_date, uuid) AS total,
       sum(change)::DECIMAL(28, 2) AS total_change
FROM (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY budget_uuid ORDER BY created_date, uuid)
               AS session
    FROM saves
)
GROUP BY ALL
