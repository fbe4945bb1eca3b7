-- uses: symbols, closes
SELECT trade_id, ticker, quote_date, close_price, quantity * (unit_price - close_price) AS slippage
FROM buys JOIN symbols USING (asset) JOIN closes USING (ticker)
WHERE quote_date = trade_ts::DATE AND quantity > 0 AND unit_price IS NOT NULL
