-- uses: dated_trades
WITH RECURSIVE steps AS (
    SELECT account_id, asset, side, quantity, coalesce(unit_price, 0)::DOUBLE AS price,
           row_number() OVER (PARTITION BY account_id, asset ORDER BY trade_ts, side, trade_id) AS step
    FROM dated_trades
),
states(account_id, asset, done, held, average, gain) AS (
    SELECT DISTINCT account_id, asset, 0::BIGINT, 0::DECIMAL(28, 6), 0::DOUBLE, 0::DOUBLE FROM steps WHERE side = 'buy'
    UNION ALL
    SELECT states.account_id, states.asset, step,
           if(side = 'buy', held + quantity, held - least(held, quantity))::DECIMAL(28, 6),
           if(side = 'buy', (held * average + quantity * price) / (held + quantity), average),
           if(side = 'buy', gain, gain + least(held, quantity) * (price - average))
    FROM states JOIN steps ON steps.account_id = states.account_id AND steps.asset = states.asset AND step = done + 1
)
SELECT account_id, asset, held AS total_quantity, if(held > 0, average, NULL) AS avg_cost, gain AS realised_gain
FROM states
QUALIFY done = max(done) OVER (PARTITION BY account_id, asset)
