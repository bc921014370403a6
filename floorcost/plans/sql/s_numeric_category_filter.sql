-- uses: s_translated
SELECT * EXCLUDE (detail_id, synced_at, cpi, is_number)
FROM s_translated
WHERE NOT _fivetran_deleted AND NOT is_number
