SELECT * EXCLUDE (synced_at) FROM revisions
