-- uses: closes
SELECT ticker, quote_date, close_price,
       lag(close_price) OVER (PARTITION BY ticker ORDER BY quote_date) AS previous_price,
       close_price / previous_price AS price_ratio
FROM closes
QUALIFY price_ratio >= 1.1 OR price_ratio <= 0.9
