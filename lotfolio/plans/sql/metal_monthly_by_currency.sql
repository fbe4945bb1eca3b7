-- uses: metal_closes, positive_rates
WITH euros AS (
    SELECT metal, 'EUR' AS currency, quote_date, close_price / rate / unit_divisor AS price
    FROM metal_closes JOIN positive_rates USING (quote_date)
    WHERE pair = 'EURUSD=X' AND unit_divisor > 0 AND quote_date BETWEEN '2021-01-30' AND '2024-01-30'
),
prices AS (
    SELECT * FROM euros
    UNION ALL
    SELECT metal, pair[4:6], quote_date, price * rate
    FROM euros JOIN positive_rates USING (quote_date)
    WHERE regexp_full_match(pair, 'EUR[A-Z]{3}=X') AND pair <> 'EUREUR=X'
)
SELECT metal, currency, date_trunc('month', quote_date)::DATE AS price_month, count(*)::INTEGER AS priced_days,
       avg(price) AS mean_price, min(price) AS low_price, max(price) AS high_price,
       arg_max(price, quote_date) AS last_price
FROM prices
GROUP BY ALL
