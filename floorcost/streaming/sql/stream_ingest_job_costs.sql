SELECT CASE WHEN project_id IS NULL THEN 'no_project'
            WHEN posted_at IS NULL THEN 'no_date'
            ELSE 'accepted' END AS status,
       date_trunc('month', posted_at)::DATE AS month,
       count(*) AS entries,
       ifnull(sum(total_paid_amount), 0)::DECIMAL(28, 2) AS paid
FROM (SELECT DISTINCT * FROM job_costs)
GROUP BY ALL
