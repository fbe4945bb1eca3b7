-- uses: fifo_open_lots
SELECT asset, sum(quantity)::DECIMAL(28, 6) AS total_quantity, coalesce(sum(fee), 0)::DECIMAL(28, 6) AS total_fee,
       sum(quantity::DECIMAL(19, 6) * coalesce(unit_price, 0))::DOUBLE / sum(quantity)::DOUBLE AS avg_price
FROM fifo_open_lots
WHERE asset IS NOT NULL
GROUP BY asset
