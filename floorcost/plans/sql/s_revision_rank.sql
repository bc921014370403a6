SELECT * EXCLUDE (synced_at), row_number() OVER newest_first AS rn
FROM revisions
WINDOW newest_first AS (PARTITION BY budget_uuid ORDER BY created_date DESC NULLS FIRST, uuid DESC)
