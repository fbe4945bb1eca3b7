-- uses: trades, symbols, closes
SELECT side, trade_id, symbols.ticker, quote_date, close_price AS market_close,
       unit_price::DOUBLE / close_price AS price_ratio
FROM trades
JOIN symbols USING (asset)
ASOF JOIN closes ON closes.ticker = symbols.ticker AND trade_ts::DATE >= quote_date
WHERE trade_ts::DATE - quote_date <= 6 AND (price_ratio < 0.8 OR price_ratio > 1.25)
