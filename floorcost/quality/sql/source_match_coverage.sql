-- uses: a_lines, w_lines, s_lines
WITH keys (project_uuid, cpi, item, letter) AS (
    SELECT project_uuid, at_cpi, at_line_item, 'A' FROM a_lines
    UNION SELECT project_uuid, jcr_cpi, jcr_line_item, 'W' FROM w_lines
    UNION SELECT project_uuid, sg_cpi, sg_line_item, 'S' FROM s_lines
)
SELECT project_uuid, sources,
       count(*) AS key_count,
       key_count / sum(key_count) OVER (PARTITION BY project_uuid) AS share
FROM (
    SELECT project_uuid,
           CASE WHEN cpi IS NULL OR item IS NULL THEN 'unmatchable'
                ELSE string_agg(letter, '' ORDER BY strpos('AWS', letter)) END AS sources
    FROM keys
    GROUP BY project_uuid, cpi, item
)
GROUP BY project_uuid, sources
