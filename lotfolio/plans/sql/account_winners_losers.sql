-- uses: account_valuation
SELECT account_id, if(pnl > 0, 'winner', 'loser') AS kind,
       (row_number() OVER (PARTITION BY account_id, pnl > 0 ORDER BY abs(pnl) DESC, asset))::INTEGER AS place,
       asset, pnl, return_pct
FROM account_valuation
WHERE abs(pnl) > 0.000001
QUALIFY place <= 3
