-- uses: w_lines
SELECT project_uuid, project_type, completed_date,
       lower(jcr_cpi) AS cpi,
       fsum(jcr_actuals_per_usf) AS unit_cost
FROM w_lines
JOIN projects ON uuid = project_uuid
WHERE project_total_usf >= 1 AND jcr_actuals_per_usf IS NOT NULL
GROUP BY ALL
