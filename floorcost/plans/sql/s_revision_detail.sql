-- uses: s_translated
SELECT revision_uuid, currency,
       local_sum::DOUBLE AS budget,
       cpi AS cpi_categories,
       lower(cost_description) AS cost_description,
       nullif(reporting_sum, local_sum)::DOUBLE / local_sum::DOUBLE AS rate
FROM (
    SELECT revision_uuid, category, cpi, cost_description,
           max(currency) AS currency,
           sum(final_cost) AS local_sum,
           sum(initial_cost) AS reporting_sum
    FROM s_translated
    WHERE NOT _fivetran_deleted AND NOT is_number
    GROUP BY ALL
)
WHERE local_sum > 0
