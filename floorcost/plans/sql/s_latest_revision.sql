-- uses: s_revision_rank
SELECT budget_uuid, uuid AS revision_uuid, created_date::DATE::TIMESTAMP AS sg_budget_date
FROM s_revision_rank
WHERE rn = 1 AND NOT _fivetran_deleted
