-- uses: a_translated, s_translated
WITH spellings (source, raw_category, translated, dropped) AS (
    SELECT 'A', category, cpi, false FROM a_translated
    UNION ALL SELECT 'W', cpi, cpi, false FROM job_costs
    UNION ALL SELECT 'S', category, cpi, is_number FROM s_translated
)
SELECT source, raw_category, translated, count(*) AS row_count, dropped,
       ifnull(translated IN (SELECT cpi FROM a_translated), false) AS known_to_a
FROM spellings
GROUP BY source, raw_category, translated, dropped
