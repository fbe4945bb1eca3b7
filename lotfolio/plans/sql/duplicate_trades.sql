-- uses: trades
SELECT side, trade_id, min(trade_id) OVER alike AS original_id, account_id, asset, count(*) OVER alike AS copies
FROM trades
WHERE asset IS NOT NULL AND trade_ts IS NOT NULL AND quantity IS NOT NULL
WINDOW alike AS (PARTITION BY side, account_id, asset, trade_ts, quantity, unit_price)
QUALIFY trade_id > original_id
