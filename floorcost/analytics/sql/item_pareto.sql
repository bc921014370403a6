SELECT line_item, paid,
       row_number() OVER ranked AS position,
       sum(paid) OVER ranked::DECIMAL(28, 2) AS cumulative_paid,
       cumulative_paid::DOUBLE / sum(paid) OVER () AS cumulative_share,
       CASE WHEN (cumulative_paid - paid) * 100 < sum(paid) OVER () * 80 THEN 'A'
            WHEN (cumulative_paid - paid) * 100 < sum(paid) OVER () * 95 THEN 'B'
            ELSE 'C' END AS tier
FROM (
    SELECT lower(purchase_item) AS line_item, sum(total_paid_amount)::DECIMAL(28, 2) AS paid
    FROM job_costs
    GROUP BY ALL
)
WHERE line_item IS NOT NULL AND paid > 0
WINDOW ranked AS (ORDER BY paid DESC, line_item)
