-- uses: trades, splits
WITH restated AS (
    SELECT *, quantity * split_factor AS shares
    FROM (
        SELECT *, coalesce((
            SELECT product(ratio) FROM splits WHERE splits.asset = trades.asset AND split_date > trade_ts::DATE
        ), 1) AS split_factor
        FROM trades WHERE asset IS NOT NULL
    )
),
sold AS (SELECT account_id, asset, sum(shares) AS sold FROM restated WHERE side = 'sell' GROUP BY ALL),
netted AS (
    SELECT *, least(shares, sum(shares) OVER queue - greatest(sold, 0)) AS remainder
    FROM restated LEFT JOIN sold USING (account_id, asset)
    WHERE side = 'buy' AND quantity > 0
    WINDOW queue AS (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
)
SELECT trade_id, account_id, asset, trade_ts, split_factor, remainder AS quantity,
       unit_price / split_factor AS unit_price, fee
FROM netted
WHERE remainder > 5e-7
