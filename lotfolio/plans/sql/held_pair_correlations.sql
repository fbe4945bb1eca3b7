-- uses: assets_held_together, symbols, share_returns
WITH moves AS (
    SELECT asset, quote_date, daily_return
    FROM symbols JOIN share_returns USING (ticker)
    WHERE quote_date BETWEEN '2023-01-31' AND '2024-01-30'
),
shared AS (
    SELECT asset_a, asset_b, a.daily_return AS x, b.daily_return AS y
    FROM assets_held_together
    JOIN moves a ON a.asset = asset_a
    JOIN moves b ON b.asset = asset_b AND b.quote_date = a.quote_date
)
SELECT asset_a, asset_b, count(x)::INTEGER AS common_days,
       CASE WHEN count(x) >= 20 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM assets_held_together LEFT JOIN shared USING (asset_a, asset_b)
GROUP BY asset_a, asset_b
