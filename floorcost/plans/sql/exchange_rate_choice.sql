-- uses: fx_lookup
SELECT *,
       coalesce(rate, published_rate, 1) AS sg_exchange_rate,
       CASE WHEN rate IS NOT NULL THEN 'implied'
            WHEN published_rate IS NOT NULL THEN 'published'
            ELSE 'default' END AS rate_source
FROM fx_lookup
