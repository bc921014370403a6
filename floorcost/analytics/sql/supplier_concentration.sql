SELECT project_id,
       count(*) AS supplier_count,
       sum(billed)::DECIMAL(28, 2) AS invoiced,
       first(supplier_id ORDER BY billed DESC, supplier_id) AS top_supplier_id,
       max(share) AS top_share,
       sum(share * share) AS concentration
FROM (
    SELECT project_id, supplier_id,
           sum(invoiced_amount) AS billed,
           billed::DOUBLE / sum(billed) OVER (PARTITION BY project_id) AS share
    FROM job_costs
    WHERE project_id IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY project_id, supplier_id
    HAVING billed > 0
)
GROUP BY ALL
