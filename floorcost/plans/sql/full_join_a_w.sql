-- uses: matched_rows
SELECT * EXCLUDE (origin)
FROM (
    SELECT origin, COLUMNS('^project_'), cpi, line_item, at_sign_date, at_currency,
           max(COLUMNS('^(at|jcr)_.*_per_'))
    FROM matched_rows
    WHERE origin <> 'S'
    GROUP BY ALL
)
