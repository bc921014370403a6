-- uses: a_current_rows
SELECT DISTINCT project_code, line_item
FROM a_current_rows
WHERE project_code IS NOT NULL AND line_item IS NOT NULL
