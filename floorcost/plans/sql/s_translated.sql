SELECT *, regexp_full_match(cpi, '[0-9.]+') AS is_number
FROM (
    SELECT *,
           ifnull(
               category.replace('_', ' ').upper().replace('COSTS', 'COST').replace('  ', ' '),
               'OTHER'
           ) AS cpi
    FROM revision_details
)
