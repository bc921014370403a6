-- uses: s_revision_rank
SELECT budget_uuid, uuid AS revision_uuid, created_date,
       _fivetran_deleted IS FALSE AS live,
       count(*) OVER (PARTITION BY budget_uuid) AS revision_count
FROM s_revision_rank
QUALIFY rn = 1
