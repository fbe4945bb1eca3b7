-- uses: dated_trades
WITH balances AS (
    SELECT DISTINCT account_id, asset, trade_date,
           sum(signed_quantity) OVER (PARTITION BY account_id, asset ORDER BY trade_date) AS balance
    FROM dated_trades
),
closings AS (
    SELECT *, min(trade_date) FILTER (balance <= 0) OVER (PARTITION BY account_id, asset ORDER BY trade_date DESC)
              AS closed_on
    FROM balances
)
SELECT account_id, asset, min(trade_date) AS opened_on, closed_on, max(balance)::DECIMAL(28, 6) AS peak_quantity
FROM closings
WHERE balance > 0
GROUP BY account_id, asset, closed_on
