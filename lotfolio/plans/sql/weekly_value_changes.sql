-- uses: trades, symbols
WITH days(day) AS (VALUES (DATE '2024-01-23'), (DATE '2024-01-30')),
held AS (
    SELECT asset, day, greatest(sum(quantity) FILTER (counted AND side = 'buy' AND quantity > 0)
                                - greatest(sum(quantity) FILTER (counted AND side = 'sell'), 0), 0) AS shares
    FROM (SELECT *, trade_ts IS NULL OR trade_ts::DATE <= day AS counted FROM trades, days)
    WHERE asset IS NOT NULL
    GROUP BY asset, day
),
prices AS (
    SELECT ticker, day, arg_max(close_price, (quote_date, seq)) AS price
    FROM days JOIN share_quotes ON quote_date BETWEEN day - 6 AND day
    WHERE NOT isnan(close_price)
    GROUP BY ticker, day
),
valued AS (SELECT * FROM held LEFT JOIN symbols USING (asset) LEFT JOIN prices USING (ticker, day))
SELECT asset, a.shares * a.price AS opening_value, a.shares * (b.price - a.price) AS price_effect,
       (b.shares - a.shares) * b.price AS trade_effect, b.shares * b.price AS closing_value,
       CASE WHEN a.ticker IS NULL THEN 'no_ticker' WHEN a.price IS NULL AND b.price IS NULL THEN 'no_prices'
            WHEN a.price IS NULL THEN 'no_opening_price' WHEN b.price IS NULL THEN 'no_closing_price' END AS reason
FROM valued a JOIN valued b USING (asset)
WHERE a.day < b.day AND a.shares + b.shares > 0
