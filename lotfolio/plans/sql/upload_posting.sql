-- uses: trade_import, trades, stream_open_positions
WITH highest AS (SELECT side, max(trade_id) AS last_id FROM trades GROUP BY side),
posted AS (
    SELECT *, coalesce(last_id, 0) + row_number() OVER (PARTITION BY side ORDER BY import_id) AS trade_id
    FROM trade_import LEFT JOIN highest USING (side)
    WHERE accepted
),
booked AS (FROM trades UNION ALL BY NAME FROM posted),
sold AS (SELECT account_id, asset, sum(quantity) AS total FROM booked WHERE side = 'sell' GROUP BY ALL),
lots AS (
    SELECT *, least(quantity, sum(quantity) OVER queue - greatest(total, 0)) AS remainder
    FROM booked LEFT JOIN sold USING (account_id, asset)
    WHERE side = 'buy' AND quantity > 0
    WINDOW queue AS (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
),
held AS (
    SELECT account_id, asset, sum(remainder) AS shares, sum(remainder::DECIMAL(19, 6) * unit_price)::DOUBLE AS paid
    FROM lots WHERE remainder > 0 GROUP BY ALL
)
SELECT import_id, side, trade_id, account_id, asset, quantity,
       coalesce(total_quantity, 0)::DECIMAL(28, 6) AS held_before, coalesce(shares, 0)::DECIMAL(28, 6) AS held_after,
       coalesce(total_quantity * avg_price, 0) AS cost_before, coalesce(paid, 0) AS cost_after
FROM posted LEFT JOIN stream_open_positions USING (account_id, asset) LEFT JOIN held USING (account_id, asset)
