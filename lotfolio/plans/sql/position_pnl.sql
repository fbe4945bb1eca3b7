-- uses: positions_with_prices
SELECT *, total_quantity * avg_price AS cost_basis, total_quantity * last_price AS market_value,
       market_value - cost_basis - total_fee AS pnl, coalesce(100 * pnl / nullif(cost_basis, 0), 0) AS return_pct
FROM positions_with_prices
