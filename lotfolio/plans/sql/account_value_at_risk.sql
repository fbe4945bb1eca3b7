-- uses: holdings, symbols, closes, share_returns
WITH prices AS (
    SELECT ticker, arg_max(close_price, quote_date) AS price
    FROM closes
    WHERE quote_date BETWEEN '2024-01-24' AND '2024-01-30'
    GROUP BY ticker
),
scenarios AS (
    SELECT DISTINCT quote_date FROM share_quotes WHERE quote_date <= '2024-01-30' ORDER BY quote_date DESC LIMIT 250
),
worst AS (
    SELECT account_id, sum(quantity * price) AS exposure, sum(quantity * price * coalesce(daily_return, 0)) AS outcome
    FROM holdings JOIN symbols USING (asset) JOIN prices USING (ticker) CROSS JOIN scenarios
    LEFT JOIN share_returns USING (ticker, quote_date)
    GROUP BY account_id, quote_date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY outcome) <= 13
)
SELECT account_id, max(exposure) AS exposure, -max(outcome) AS value_at_risk, -avg(outcome) AS shortfall
FROM worst
GROUP BY account_id
