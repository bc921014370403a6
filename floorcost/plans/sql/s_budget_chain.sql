-- uses: s_owned_revisions, s_revision_detail
SELECT s_owned_revisions.*, currency, budget,
       cpi_categories AS cpi, cost_description AS line_item, rate
FROM s_owned_revisions
JOIN s_revision_detail USING (revision_uuid)
