SELECT project_id, lower(cpi) AS cpi,
       count(*) AS entries,
       sum(unpaid)::DECIMAL(28, 2) AS open_total,
       sum(if(age BETWEEN 0 AND 30, unpaid, 0))::DECIMAL(28, 2) AS days_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DECIMAL(28, 2) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DECIMAL(28, 2) AS days_61_90,
       sum(if(age > 90, unpaid, 0))::DECIMAL(28, 2) AS days_over_90,
       sum(if(posted_at IS NULL, unpaid, 0))::DECIMAL(28, 2) AS undated
FROM (
    SELECT *,
           ifnull(total_projected_spend, 0) - ifnull(total_paid_amount, 0) AS unpaid,
           max(posted_at::DATE) OVER () - posted_at::DATE AS age
    FROM job_costs
)
WHERE unpaid > 0
GROUP BY ALL
