-- uses: held_tickers, week_prices
SELECT ticker, last_price, price_date FROM held_tickers LEFT JOIN week_prices USING (ticker)
