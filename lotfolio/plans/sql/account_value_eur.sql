-- uses: holdings, symbols, closes, positive_rates
WITH prices AS (
    SELECT ticker, close_price, coalesce(currency, 'unknown') AS currency
    FROM closes
    WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30'
    QUALIFY quote_date = max(quote_date) OVER (PARTITION BY ticker)
),
rates AS (
    SELECT pair, arg_max(rate, quote_date) AS per_euro
    FROM positive_rates
    WHERE quote_date <= '2024-01-30'
    GROUP BY pair
),
exposures AS (
    SELECT account_id, currency, sum(quantity * close_price) AS local_value, if(currency = 'EUR', 1, per_euro) AS rate
    FROM holdings JOIN symbols USING (asset) JOIN prices USING (ticker)
    LEFT JOIN rates ON pair = 'EUR' || currency || '=X'
    GROUP BY ALL
)
SELECT *, local_value / rate AS eur_value, eur_value / sum(local_value / rate) OVER (PARTITION BY account_id) AS weight
FROM exposures
