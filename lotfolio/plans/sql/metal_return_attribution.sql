-- uses: metal_closes, positive_rates
SELECT *, (1 + usd_return) * (1 + fx_return) - 1 AS eur_return
FROM (
    SELECT metal, year(quote_date)::INTEGER AS return_year, min(quote_date) AS first_date, max(quote_date) AS last_date,
           arg_max(close_price, quote_date) / arg_min(close_price, quote_date) - 1 AS usd_return,
           arg_min(rate, quote_date) / arg_max(rate, quote_date) - 1 AS fx_return
    FROM metal_closes JOIN positive_rates USING (quote_date)
    WHERE pair = 'EURUSD=X' AND quote_date BETWEEN '2021-01-30' AND '2024-01-30'
    GROUP BY ALL
    HAVING count(*) >= 2
)
