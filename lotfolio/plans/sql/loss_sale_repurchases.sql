-- uses: sale_pieces
WITH losses AS (
    SELECT sale.trade_id AS sell_id, account_id, asset, sale.trade_ts AS sold_at,
           sum(shares * (lot.unit_price - sale.unit_price))::DOUBLE AS loss
    FROM sale_pieces
    GROUP BY ALL
)
SELECT sell_id, account_id, asset, loss, count(*) AS repurchases, sum(quantity)::DECIMAL(28, 6) AS repurchased_quantity
FROM losses JOIN buys USING (account_id, asset)
WHERE loss > 0 AND quantity > 0 AND trade_ts > sold_at AND trade_ts <= sold_at + INTERVAL 720 HOURS
GROUP BY ALL
