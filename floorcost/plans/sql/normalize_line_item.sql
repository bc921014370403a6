SELECT purchase_item, count(*) AS entries, lower(purchase_item) AS line_item
FROM job_costs
GROUP BY ALL
