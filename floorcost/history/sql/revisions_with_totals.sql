SELECT *,
       _fivetran_deleted IS FALSE AS live,
       (SELECT ifnull(sum(final_cost), 0) FROM revision_details AS line
        WHERE revision_uuid = uuid AND NOT line._fivetran_deleted)::DECIMAL(28, 2) AS total
FROM revisions
