-- uses: valid_trades
WITH balances AS (
    SELECT *, sum(signed_quantity) OVER timeline AS balance, row_number() OVER timeline AS step
    FROM valid_trades
    WINDOW timeline AS (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, side, trade_id)
)
SELECT account_id, asset,
       CASE WHEN min(side) = 'sell' THEN 'never_bought'
            WHEN arg_max(balance, step) < 0 THEN 'oversold'
            ELSE 'sold_early' END AS kind,
       arg_min(trade_id, step) FILTER (balance < 0) AS first_sell_id,
       min(balance)::DECIMAL(28, 6) AS lowest_balance, arg_max(balance, step)::DECIMAL(28, 6) AS final_balance
FROM balances
GROUP BY account_id, asset
HAVING min(balance) < 0
