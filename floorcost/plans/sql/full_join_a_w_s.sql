-- uses: matched_rows
SELECT * EXCLUDE (origin)
FROM (
    SELECT origin, COLUMNS('^project_'), cpi, line_item, COLUMNS('_(date|currency)$'),
           max(COLUMNS('_per_'))
    FROM matched_rows
    GROUP BY ALL
)
