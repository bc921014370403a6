SELECT project_id, week_start,
       count(*) AS entries,
       ifnull(sum(total_paid_amount), 0)::DECIMAL(28, 2) AS paid,
       count(*) FILTER (late) AS late_entries,
       ifnull(sum(total_paid_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_paid
FROM (
    SELECT *,
           date_trunc('week', posted_at)::DATE AS week_start,
           synced_at >= week_start + INTERVAL 9 DAYS AS late
    FROM job_costs
    WHERE posted_at IS NOT NULL
)
GROUP BY ALL
