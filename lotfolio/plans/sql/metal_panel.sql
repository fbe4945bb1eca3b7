-- uses: metal_conversions
SELECT quote_date, max(price) FILTER (metal = 'gold') AS gold_eur_oz,
       max(price) FILTER (metal = 'silver') AS silver_eur_oz, max(price) FILTER (metal = 'copper') AS copper_eur_oz
FROM metal_conversions
WHERE metal IN ('gold', 'silver', 'copper')
GROUP BY quote_date
ORDER BY quote_date
