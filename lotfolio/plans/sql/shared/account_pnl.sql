-- uses: stream_open_positions, asset_prices
SELECT account_id, asset, ticker, total_quantity, total_fee, avg_price, last_price,
       total_quantity * avg_price AS cost_basis, total_quantity * last_price AS market_value,
       market_value - cost_basis - total_fee AS pnl, coalesce(100 * pnl / nullif(cost_basis, 0), 0) AS return_pct
FROM stream_open_positions LEFT JOIN asset_prices USING (asset)
