-- uses: s_numeric_category_filter
SELECT *,
       ifnull(regexp_matches(upper(category), '#([A-Z0-9/]+[!?]|N/A)'), false) AS spreadsheet_error
FROM s_numeric_category_filter
