-- uses: a_lines, w_lines, s_lines
WITH a AS (SELECT * RENAME (at_cpi AS cpi, at_line_item AS line_item) FROM a_lines),
     w AS (SELECT * RENAME (jcr_cpi AS cpi, jcr_line_item AS line_item) FROM w_lines),
     s AS (
         SELECT * EXCLUDE (sg_exchange_rate) RENAME (sg_cpi AS cpi, sg_line_item AS line_item)
         FROM s_lines
     )
SELECT a.*, COLUMNS('^sg_'), COLUMNS('^jcr_'), 'A' AS origin
FROM a
LEFT JOIN w USING (project_uuid, cpi, line_item)
LEFT JOIN s USING (project_uuid, cpi, line_item)
UNION ALL BY NAME
SELECT *, 'W' AS origin FROM w ANTI JOIN a USING (project_uuid, cpi, line_item)
UNION ALL BY NAME
SELECT *, 'S' AS origin FROM s ANTI JOIN a USING (project_uuid, cpi, line_item)
