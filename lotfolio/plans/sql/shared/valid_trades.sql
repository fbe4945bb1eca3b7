-- uses: trades
SELECT *, trade_ts::DATE AS trade_date, if(side = 'buy', quantity, -quantity) AS signed_quantity,
       quantity::DECIMAL(19, 6) * coalesce(unit_price, 0) AS amount
FROM trades
WHERE asset IS NOT NULL AND quantity > 0
