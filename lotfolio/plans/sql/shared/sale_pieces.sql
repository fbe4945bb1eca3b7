-- uses: valid_trades
WITH spans AS (
    SELECT *, sum(quantity) OVER (PARTITION BY account_id, asset, side ORDER BY trade_ts NULLS LAST, trade_id) AS upto
    FROM valid_trades
)
SELECT account_id, asset, sale, lot,
       (least(sale.upto, lot.upto) - greatest(sale.upto - sale.quantity, lot.upto - lot.quantity))::DECIMAL(19, 6)
       AS shares
FROM spans sale JOIN spans lot USING (account_id, asset)
WHERE sale.side = 'sell' AND lot.side = 'buy' AND shares > 0
