SELECT ticker, quote_date AS price_date, price AS last_price, lag(price) OVER history AS previous_price
FROM (
    SELECT ticker, quote_date, arg_max(close_price, seq) AS price
    FROM share_quotes
    WHERE NOT isnan(close_price)
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY ticker ORDER BY quote_date)
QUALIFY lead(quote_date) OVER history IS NULL
