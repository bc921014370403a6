-- uses: a_lines
SELECT * EXCLUDE (at_cpi, at_line_item) FROM a_lines
