-- uses: dated_trades, actions, splits
WITH earlier AS (
    SELECT account_id, t.asset, ex_date, ticker, dividend_per_share, currency, signed_quantity * coalesce((
        SELECT product(ratio) FROM splits
        WHERE splits.asset = t.asset AND split_date > trade_date AND split_date <= ex_date
    ), 1) AS shares
    FROM dated_trades t JOIN actions ON t.asset = actions.asset AND trade_date < ex_date
    WHERE kind = 'dividend' AND dividend_per_share > 0
)
SELECT account_id, asset, ex_date, ticker, sum(shares) AS shares_held, dividend_per_share, currency,
       shares_held * dividend_per_share AS income
FROM earlier
GROUP BY account_id, asset, ex_date, ticker, dividend_per_share, currency
HAVING shares_held > 5e-7
