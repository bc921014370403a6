SELECT * EXCLUDE (running),
       len([
           mark FOR mark IN range(5, 100, 10)
           IF project_invoiced * mark > (running - invoiced_amount) * 100
              AND project_invoiced * mark <= running * 100
       ])::INT AS marks
FROM (
    SELECT *,
           sum(invoiced_amount) OVER (PARTITION BY project_id)::DECIMAL(28, 2) AS project_invoiced,
           sum(invoiced_amount) OVER (
               PARTITION BY project_id
               ORDER BY posted_at NULLS LAST, supplier_id NULLS LAST, invoiced_amount
           ) AS running
    FROM (SELECT DISTINCT project_id, posted_at, supplier_id, invoiced_amount FROM job_costs)
    WHERE project_id IS NOT NULL AND invoiced_amount > 0
)
WHERE marks > 0
