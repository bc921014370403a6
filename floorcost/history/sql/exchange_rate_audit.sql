-- uses: s_latest_revision, s_revision_detail, best_quotes
SELECT right(currency, 3) AS currency_code,
       CASE WHEN line.rate IS NOT NULL THEN 'implied'
            WHEN quote.rate IS NOT NULL THEN 'published'
            ELSE 'default' END AS rate_source,
       count(*) AS line_count,
       sum(budget) AS local_total,
       sum(budget * coalesce(line.rate, quote.rate, 1)) AS converted_total,
       count(*) FILTER (line.rate < 0.75 * quote.rate OR line.rate > 1.25 * quote.rate)
           AS off_market_lines
FROM s_revision_detail AS line
JOIN s_latest_revision USING (revision_uuid)
LEFT JOIN best_quotes AS quote
    ON from_currency = right(currency, 3) AND rate_date = sg_budget_date::DATE
GROUP BY ALL
