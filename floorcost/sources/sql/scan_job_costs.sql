SELECT * EXCLUDE (supplier_id, posted_at, synced_at) FROM job_costs
