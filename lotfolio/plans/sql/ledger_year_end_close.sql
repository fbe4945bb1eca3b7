WITH sold AS (
    SELECT account_id, asset, count(*) FILTER (trade_ts < '2024-01-01') AS old_sales,
           coalesce(sum(quantity) FILTER (trade_ts < '2024-01-01'), 0) AS old_total, coalesce(sum(quantity), 0) AS total
    FROM sells WHERE asset IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(quantity > 0, false) AS is_lot,
           coalesce(trade_ts < '2024-01-01' AND (
               NOT is_lot OR sum(greatest(quantity, 0)) OVER queue <= least(old_total, total)), false) AS archived
    FROM buys LEFT JOIN sold USING (account_id, asset)
    WHERE asset IS NOT NULL
    WINDOW queue AS (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
),
bought AS (
    SELECT account_id, asset, count(*) FILTER (archived) AS retired, count(*) FILTER (NOT archived) AS live,
           sum(quantity) FILTER (archived AND is_lot) AS shares,
           sum(quantity::DECIMAL(19, 6) * unit_price) FILTER (archived AND is_lot) AS paid
    FROM marked GROUP BY ALL
)
SELECT account_id, asset, coalesce(retired, 0) AS archived_buys, coalesce(old_sales, 0) AS archived_sells,
       coalesce(live, 0) AS live_buys,
       (coalesce(old_total, 0) - coalesce(shares, 0))::DECIMAL(28, 6) AS carried_quantity,
       coalesce(paid, 0)::DOUBLE AS archived_cost
FROM bought FULL JOIN sold USING (account_id, asset)
WHERE archived_buys + archived_sells > 0
