-- uses: symbols, unwanted_assets
WITH days AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2021-01-30', DATE '2024-01-30', INTERVAL 1 DAY) calendar(day)
    WHERE isodow(day) <= 5
),
sold AS (SELECT as_of, asset, sum(quantity) AS total FROM days JOIN sells ON trade_ts::DATE <= as_of GROUP BY ALL),
queue AS (
    SELECT asset, trade_ts, quantity, unit_price, fee,
           sum(quantity) OVER (PARTITION BY asset ORDER BY trade_ts, trade_id) AS bought
    FROM buys ANTI JOIN unwanted_assets USING (asset)
    WHERE quantity > 0 AND asset IS NOT NULL AND trade_ts IS NOT NULL
),
lots AS (
    SELECT *, least(quantity, bought - greatest(total, 0))::DECIMAL(19, 6) AS remainder
    FROM days JOIN queue ON trade_ts::DATE <= as_of LEFT JOIN sold USING (as_of, asset)
),
positions AS (
    SELECT as_of, asset, sum(remainder)::DOUBLE AS shares, sum(remainder * coalesce(unit_price, 0))::DOUBLE AS cost,
           sum(coalesce(fee, 0))::DOUBLE AS fees
    FROM lots
    WHERE remainder > 0
    GROUP BY ALL
),
prices AS (
    SELECT as_of, ticker, arg_max(close_price, (quote_date, seq)) AS price
    FROM days JOIN share_quotes ON quote_date BETWEEN as_of - 6 AND as_of
    WHERE NOT isnan(close_price)
    GROUP BY ALL
)
SELECT as_of, count(asset) AS positions, count(asset) - count(price) AS unpriced, coalesce(sum(cost), 0) AS invested,
       coalesce(sum(shares * price), 0) AS current_value, coalesce(sum(shares * price - cost - fees), 0) AS profit
FROM days LEFT JOIN positions USING (as_of) LEFT JOIN symbols USING (asset) LEFT JOIN prices USING (as_of, ticker)
GROUP BY as_of
