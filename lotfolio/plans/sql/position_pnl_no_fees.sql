-- uses: position_pnl
SELECT asset, total_quantity, 0::DECIMAL(28, 6) AS total_fee, avg_price, last_price, cost_basis, market_value,
       market_value - cost_basis AS pnl,
       coalesce(100 * (market_value - cost_basis) / nullif(cost_basis, 0), 0) AS return_pct
FROM position_pnl
