-- uses: portfolio_valuation, symbols, quote_history_merge
WITH newest AS (
    SELECT * FROM quote_history_merge WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30'
    QUALIFY quote_date = max(quote_date) OVER (PARTITION BY ticker)
),
held AS (SELECT asset, ticker, total_quantity, total_fee, avg_price, cost_basis FROM portfolio_valuation)
SELECT asset, held.ticker, total_quantity, total_fee, avg_price, close_price AS last_price, quote_date AS price_date,
       download_id, cost_basis, total_quantity * close_price AS market_value,
       market_value - cost_basis - total_fee AS pnl, coalesce(100 * pnl / nullif(cost_basis, 0), 0) AS return_pct
FROM held LEFT JOIN symbols USING (asset) LEFT JOIN newest ON newest.ticker = symbols.ticker
