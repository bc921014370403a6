SELECT * EXCLUDE (detail_id, synced_at) FROM revision_details
