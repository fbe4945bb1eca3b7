-- uses: missing_tickers, portfolio_valuation, missing_series, fresh_metal_prices
SELECT 'portfolio' AS job, 'buys_read' AS measure, count(*) AS row_count FROM buys
UNION ALL SELECT 'portfolio', 'sells_read', count(*) FROM sells
UNION ALL SELECT 'portfolio', 'missing_tickers', count(*) FROM missing_tickers
UNION ALL SELECT 'portfolio', 'positions_written', count(*) FROM portfolio_valuation
UNION ALL SELECT 'metals', 'missing_series', count(*) FROM missing_series
UNION ALL SELECT 'metals', 'prices_upserted', count(*) FROM fresh_metal_prices
