-- uses: best_quotes
WITH calendar AS (
    SELECT from_currency,
           unnest(generate_series(
               min(rate_date), (SELECT max(rate_date) FROM best_quotes), INTERVAL 1 DAY
           ))::DATE AS rate_date
    FROM best_quotes
    GROUP BY from_currency
)
SELECT calendar.*, rate,
       quote.rate_date AS quoted_date,
       (calendar.rate_date - quote.rate_date)::INT AS days_stale
FROM calendar
ASOF JOIN best_quotes AS quote
    ON calendar.from_currency = quote.from_currency AND calendar.rate_date >= quote.rate_date
