WITH a_budgets AS (FROM a_budgets WHERE submitted_date < (FROM cutoff)),
     job_costs AS (FROM job_costs WHERE synced_at < (FROM cutoff)),
     revisions AS (FROM revisions WHERE synced_at < (FROM cutoff)),
     revision_details AS (FROM revision_details WHERE synced_at < (FROM cutoff))
SELECT (FROM cutoff) AS as_of, * FROM ({cpi_level})
