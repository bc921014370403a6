SELECT lower(purchase_item) AS line_item,
       count(*) AS estimated_entries,
       (SELECT count(purchase_item) FROM job_costs) AS total_entries
FROM job_costs
WHERE purchase_item IS NOT NULL
GROUP BY line_item
HAVING count(*) * 500 >= (SELECT count(purchase_item) FROM job_costs)
