-- uses: a_lines, w_lines
WITH a AS (SELECT project_uuid, at_line_item AS item FROM a_lines WHERE item <> ''),
     w AS (SELECT project_uuid, jcr_line_item AS item FROM w_lines WHERE item <> ''),
     pairs AS (
         SELECT project_uuid, only_a.item AS one, only_w.item AS other
         FROM (FROM a EXCEPT FROM w) AS only_a
         JOIN (FROM w EXCEPT FROM a) AS only_w USING (project_uuid)
         WHERE abs(length(one) - length(other)) <= 2
     )
SELECT project_uuid,
       one AS a_item,
       first(other ORDER BY edits, other) AS w_item,
       min(edits)::INT AS distance,
       count(*) AS candidates
FROM ({code_point_edits})
WHERE edits <= 2
GROUP BY ALL
