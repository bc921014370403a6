-- uses: s_live_details
SELECT revision_uuid, currency,
       local_sum::DOUBLE AS budget,
       nullif(reporting_sum, local_sum)::DOUBLE / local_sum::DOUBLE AS rate
FROM (
    SELECT revision_uuid,
           max(currency) AS currency,
           sum(final_cost) AS local_sum,
           sum(initial_cost) AS reporting_sum
    FROM s_live_details
    GROUP BY ALL
)
WHERE local_sum > 0
