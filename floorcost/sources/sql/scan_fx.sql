SELECT rate_date, from_currency, rate FROM fx
