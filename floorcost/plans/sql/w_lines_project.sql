-- uses: w_lines
SELECT * EXCLUDE (jcr_cpi, jcr_line_item) FROM w_lines
