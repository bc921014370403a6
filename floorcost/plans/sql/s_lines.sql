-- uses: s_nonzero_lines
SELECT * EXCLUDE (budget_uuid) RENAME (cpi AS sg_cpi, line_item AS sg_line_item)
FROM s_nonzero_lines
