-- uses: metal_conversions
SELECT metal, count(*) AS quoted_days, count(price) AS priced_days, count(*) - count(close_price) AS days_without_close,
       count(close_price) FILTER (rate IS NULL OR rate = 0) AS days_without_rate,
       max(quote_date) FILTER (price IS NOT NULL) AS last_priced_on
FROM metal_conversions
GROUP BY metal
