-- uses: fresh_metal_prices
SELECT * FROM fresh_metal_prices
UNION ALL
SELECT * FROM metal_prices ANTI JOIN fresh_metal_prices USING (quote_date, metal)
