-- uses: a_submission_history
WITH booked AS (
    SELECT project_id, date_trunc('month', posted_at)::DATE AS month,
           sum(total_paid_amount) AS amount
    FROM job_costs
    WHERE project_id IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT project_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM booked
    GROUP BY project_id
)
SELECT project_id, month,
       ifnull(amount, 0)::DECIMAL(28, 2) AS paid,
       sum(paid) OVER (in_time ROWS 2 PRECEDING)::DECIMAL(28, 2) AS paid_3_months,
       sum(paid) OVER in_time::DECIMAL(28, 2) AS paid_to_date,
       total AS budget,
       CASE WHEN budget > 0 THEN paid_to_date::DOUBLE / budget::DOUBLE END AS budget_used
FROM calendar
LEFT JOIN booked USING (project_id, month)
LEFT JOIN a_submission_history ON project_code = project_id AND rn = 1
WINDOW in_time AS (PARTITION BY project_id ORDER BY month)
