-- uses: trades
WITH seen AS (
    SELECT * FROM trades, (VALUES (false), (true)) views(restated)
    WHERE trade_ts::DATE <= '2023-12-31' AND (restated OR booked_on IS NULL OR booked_on <= '2023-12-31')
),
sold AS (SELECT restated, account_id, asset, sum(quantity) AS total FROM seen WHERE side = 'sell' GROUP BY ALL),
lots AS (
    SELECT restated, account_id, asset, coalesce(unit_price, 0) AS price,
           greatest(least(quantity, sum(quantity) OVER queue - greatest(total, 0)), 0)::DECIMAL(19, 6) AS remainder
    FROM seen LEFT JOIN sold USING (restated, account_id, asset)
    WHERE side = 'buy' AND quantity > 0 AND asset IS NOT NULL
    WINDOW queue AS (PARTITION BY restated, account_id, asset ORDER BY trade_ts, trade_id)
)
SELECT account_id, asset, sum(if(restated, 0, remainder))::DECIMAL(28, 6) AS reported_quantity,
       sum(if(restated, remainder, 0))::DECIMAL(28, 6) AS restated_quantity,
       sum(if(restated, 0, remainder * price))::DOUBLE AS reported_cost,
       sum(if(restated, remainder * price, 0))::DOUBLE AS restated_cost
FROM lots
GROUP BY account_id, asset
HAVING reported_quantity <> restated_quantity OR sum(if(restated, remainder, -remainder) * price) <> 0
