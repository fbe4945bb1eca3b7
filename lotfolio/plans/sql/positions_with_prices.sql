-- uses: position_summary, asset_prices
SELECT asset, ticker, total_quantity, total_fee, avg_price, last_price
FROM position_summary LEFT JOIN asset_prices USING (asset)
