-- uses: trades, white_space
WITH flaws(flaw) AS (
    VALUES ('no_asset'), ('padded_asset'), ('unknown_asset'), ('no_time'), ('bad_quantity'), ('bad_price'),
           ('no_fee'), ('late')
),
checks AS (
    SELECT side || 's' AS ledger, flaw, trade_id,
           CASE flaw
               WHEN 'no_asset' THEN coalesce(trim(asset, characters), '') = ''
               WHEN 'padded_asset' THEN trim(asset, characters) NOT IN ('', asset)
               WHEN 'unknown_asset' THEN asset IS NOT NULL
                                         AND NOT EXISTS (FROM tickers WHERE tickers.asset = trades.asset)
               WHEN 'no_time' THEN trade_ts IS NULL
               WHEN 'bad_quantity' THEN coalesce(quantity, 0) <= 0
               WHEN 'bad_price' THEN coalesce(unit_price, 0) <= 0
               WHEN 'no_fee' THEN fee IS NULL
               WHEN 'late' THEN booked_on > trade_ts::DATE
           END AS flawed
    FROM trades, flaws, white_space
)
SELECT ledger, flaw, count(*) FILTER (flawed) AS flawed_rows, count(trade_id) AS total_rows,
       min(trade_id) FILTER (flawed) AS first_trade_id
FROM (VALUES ('buys'), ('sells')) ledgers(ledger) CROSS JOIN flaws LEFT JOIN checks USING (ledger, flaw)
GROUP BY ledger, flaw
