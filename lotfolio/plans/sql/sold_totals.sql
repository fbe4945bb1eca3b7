SELECT asset, coalesce(sum(quantity), 0)::DECIMAL(28, 6) AS sold FROM sells WHERE asset IS NOT NULL GROUP BY asset
