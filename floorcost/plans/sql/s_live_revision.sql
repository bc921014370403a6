SELECT * EXCLUDE (synced_at) FROM revisions WHERE NOT _fivetran_deleted
