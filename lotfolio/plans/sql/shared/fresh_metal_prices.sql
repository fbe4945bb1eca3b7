-- uses: metal_conversions
SELECT quote_date, metal, price, 'EUR' AS currency, 'oz_troy' AS unit, DATE '2024-01-30' AS load_date
FROM metal_conversions
WHERE price IS NOT NULL
