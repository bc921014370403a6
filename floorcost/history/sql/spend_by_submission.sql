-- uses: a_submission_history
SELECT project_id, submission_id, signed_off_date,
       count(*) AS entries,
       ifnull(sum(total_paid_amount), 0)::DECIMAL(28, 2) AS paid,
       ifnull(sum(total_projected_spend), 0)::DECIMAL(28, 2) AS projected
FROM job_costs
ASOF LEFT JOIN (
    SELECT project_code, signed_off_date, max(id) AS submission_id
    FROM a_submission_history
    WHERE signed_off_date IS NOT NULL
    GROUP BY ALL
) ON project_id = project_code AND posted_at::DATE >= signed_off_date
WHERE project_id IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
