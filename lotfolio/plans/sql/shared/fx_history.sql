SELECT quote_date, arg_max(rate, seq) AS rate
FROM fx_rates
WHERE pair = 'EURUSD=X' AND quote_date BETWEEN '2021-01-30' AND '2024-01-30' AND NOT isnan(rate)
GROUP BY quote_date
