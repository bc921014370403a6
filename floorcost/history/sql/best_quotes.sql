SELECT from_currency, rate_date, max(rate) AS rate FROM fx WHERE rate IS NOT NULL GROUP BY ALL
