-- uses: incremental_open_lots, symbols, closes
WITH prices AS (
    SELECT ticker, try_cast(arg_max(close_price, quote_date)::VARCHAR AS DECIMAL(18, 6)) AS price
    FROM closes
    WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30'
    GROUP BY ticker
),
sales AS (
    SELECT account_id, asset, sum(quantity) OVER queue AS shares,
           sum(quantity::DECIMAL(19, 6) * (coalesce(unit_price, 0) - price)) OVER queue AS lost,
           bool_or(coalesce(trade_ts >= '2023-12-31', false)) OVER (PARTITION BY account_id, asset) AS bought_recently
    FROM incremental_open_lots JOIN symbols USING (asset) JOIN prices USING (ticker)
    WINDOW queue AS (PARTITION BY account_id, asset ORDER BY trade_ts NULLS LAST, trade_id)
)
SELECT account_id, asset, shares::DECIMAL(28, 6) AS shares_to_sell, lost::DOUBLE AS loss, bought_recently
FROM sales
WHERE lost > 0
QUALIFY row_number() OVER (PARTITION BY account_id, asset ORDER BY lost DESC, shares) = 1
