SELECT metal, ticker, unit_divisor, quote_date, arg_max(close_price, seq) FILTER (NOT isnan(close_price)) AS close_price
FROM instruments JOIN metal_quotes USING (ticker)
WHERE quote_date BETWEEN '2021-01-30' AND '2024-01-30'
GROUP BY metal, ticker, unit_divisor, quote_date
