-- uses: a_submission_history
SELECT project_code, total AS budget,
       min(day) AS alert_date,
       arg_min(running, day)::DECIMAL(28, 2) AS projected_to_date
FROM (
    SELECT project_id, posted_at::DATE AS day,
           sum(total_projected_spend) OVER (PARTITION BY project_id ORDER BY day) AS running
    FROM job_costs
    WHERE posted_at IS NOT NULL
)
JOIN a_submission_history ON project_code = project_id
WHERE rn = 1 AND total > 0 AND running > total
GROUP BY ALL
