-- uses: s_latest_revision, s_revision_detail_project, best_quotes
SELECT *, local_budget * rate_then AS value_then, local_budget * rate_now AS value_now
FROM (
    SELECT budget_uuid, sg_budget_date,
           right(currency, 3) AS currency_code,
           budget AS local_budget,
           arg_max(quote.rate, rate_date) FILTER (rate_date <= sg_budget_date) AS rate_then,
           arg_max(quote.rate, rate_date) AS rate_now
    FROM s_latest_revision
    JOIN s_revision_detail_project USING (revision_uuid)
    LEFT JOIN best_quotes AS quote ON from_currency = right(currency, 3)
    GROUP BY ALL
)
