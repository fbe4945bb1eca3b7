-- uses: tickers_in_force, symbols, week_prices
SELECT asset, entry.ticker, last_price
FROM tickers_in_force entry
LEFT JOIN symbols USING (asset)
LEFT JOIN week_prices ON week_prices.ticker = symbols.ticker
