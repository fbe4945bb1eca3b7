-- uses: run_trades, run_prices
WITH seen AS (SELECT * FROM run_trades WHERE as_of >= '2024-01-24' AND is_booked),
sold AS (SELECT as_of, account_id, asset, sum(quantity) AS total FROM seen WHERE side = 'sell' GROUP BY ALL),
lots AS (
    SELECT *, least(quantity, sum(quantity) OVER queue - greatest(total, 0))::DECIMAL(19, 6) AS remainder
    FROM seen LEFT JOIN sold USING (as_of, account_id, asset)
    WHERE side = 'buy' AND quantity > 0
    WINDOW queue AS (PARTITION BY as_of, account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
),
held AS (
    SELECT as_of, account_id, asset, sum(remainder)::DECIMAL(28, 6) AS total_quantity,
           sum(remainder * coalesce(unit_price, 0))::DOUBLE AS cost_basis,
           sum(remainder) * any_value(last_price) AS market_value
    FROM lots LEFT JOIN run_prices USING (as_of, asset)
    WHERE remainder > 0
    GROUP BY ALL
),
kept AS (
    SELECT as_of, account_id, asset, 'position' AS grain, 1::BIGINT AS positions,
           total_quantity, cost_basis, market_value
    FROM held WHERE as_of >= '2024-01-29'
    UNION ALL
    SELECT as_of, account_id, NULL, 'account', count(*), NULL, sum(cost_basis), coalesce(sum(market_value), 0)
    FROM held WHERE as_of < '2024-01-29' GROUP BY as_of, account_id
)
SELECT * FROM kept
