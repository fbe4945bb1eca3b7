-- uses: fresh_metal_prices
SELECT * FROM fresh_metal_prices WHERE metal IN ('gold', 'silver', 'copper')
