SELECT * RENAME (change_id AS last_change_id)
FROM (
    SELECT * EXCLUDE (synced_at) FROM revision_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at) FROM detail_changes
)
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY change_id DESC NULLS LAST) = 1
