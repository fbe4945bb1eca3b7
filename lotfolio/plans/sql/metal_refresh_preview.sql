-- uses: fresh_metal_prices
SELECT metal, count(*) FILTER (kept.price IS NULL) AS inserts,
       count(*) FILTER (kept.price IS NOT NULL AND fresh.price IS NOT NULL) AS updates,
       count(*) FILTER (fresh.price IS NULL) AS untouched,
       max(abs(fresh.price / nullif(kept.price, 0) - 1)) FILTER (isfinite(kept.price)) AS largest_change
FROM fresh_metal_prices fresh FULL JOIN metal_prices kept USING (quote_date, metal)
GROUP BY metal
