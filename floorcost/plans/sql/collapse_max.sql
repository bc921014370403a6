-- uses: matched_rows
SELECT COLUMNS('^project_'), lower(cpi) AS cpi, line_item, COLUMNS('_(date|currency)$'),
       max(COLUMNS('_per_'))
FROM matched_rows
GROUP BY ALL
