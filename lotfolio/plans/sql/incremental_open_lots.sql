WITH sold AS (SELECT account_id, asset, sum(quantity) AS total FROM sells GROUP BY ALL),
queue AS (
    SELECT buys.*, sum(quantity) OVER (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
                   - greatest(total, 0) AS unsold
    FROM buys LEFT JOIN sold USING (account_id, asset)
    WHERE quantity > 0 AND asset IS NOT NULL
)
SELECT trade_id, account_id, asset, trade_ts, least(quantity, unsold)::DECIMAL(18, 6) AS quantity, unit_price, fee
FROM queue
WHERE unsold > 0
