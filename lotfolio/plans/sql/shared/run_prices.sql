-- uses: symbols
SELECT day::DATE AS as_of, asset, arg_max(close_price, (quote_date, share_quotes.seq)) AS last_price
FROM generate_series(DATE '2024-01-23', DATE '2024-01-30', INTERVAL 1 DAY) days(day)
JOIN share_quotes ON quote_date BETWEEN day::DATE - 6 AND day::DATE AND NOT isnan(close_price)
JOIN symbols USING (ticker)
GROUP BY ALL
