WITH postings AS (
    SELECT DISTINCT project_id, supplier_id, lower(purchase_item) AS line_item,
           invoiced_amount, posted_at
    FROM job_costs
    WHERE invoiced_amount > 0
)
SELECT later.*, max(earlier.posted_at) AS previous_posted_at, count(*) AS earlier_postings
FROM postings AS later
JOIN postings AS earlier USING (project_id, supplier_id, invoiced_amount)
WHERE earlier.line_item IS NOT DISTINCT FROM later.line_item
  AND earlier.posted_at < later.posted_at
  AND earlier.posted_at >= later.posted_at - INTERVAL 336 HOURS
GROUP BY ALL
