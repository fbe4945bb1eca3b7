SELECT ticker, close_price AS last_price, quote_date AS price_date
FROM share_quotes
WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30' AND NOT isnan(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_date DESC, seq DESC) = 1
