-- uses: dated_trades, symbols, closes
WITH months AS (
    SELECT last_day(unnest(range(date_trunc('month', min(trade_ts)), TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)))
           AS month_end
    FROM dated_trades
),
positions AS (
    SELECT account_id, asset, ticker, month_end, sum(signed_quantity) AS balance,
           sum(amount) FILTER (side = 'buy' AND last_day(trade_date) = month_end) AS bought,
           sum(amount) FILTER (side = 'sell' AND last_day(trade_date) = month_end) AS sold
    FROM dated_trades JOIN months ON trade_date <= month_end LEFT JOIN symbols USING (asset)
    GROUP BY account_id, asset, ticker, month_end
)
SELECT account_id, month_end, coalesce(sum(bought), 0)::DOUBLE AS bought, coalesce(sum(sold), 0)::DOUBLE AS sold,
       coalesce(sum(balance * close_price) FILTER (balance > 0), 0) AS closing_value,
       count(*) FILTER (balance > 0 AND close_price IS NULL) AS unpriced
FROM positions ASOF LEFT JOIN closes ON closes.ticker = positions.ticker AND month_end >= quote_date
GROUP BY account_id, month_end
