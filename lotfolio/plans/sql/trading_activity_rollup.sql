-- uses: dated_trades
SELECT ['asset_month', 'asset', 'month', 'total'][1 + grouping(asset, trade_month)] AS grain, asset, trade_month,
       count(*) AS trades, sum(if(side = 'buy', amount, 0))::DOUBLE AS bought,
       sum(if(side = 'sell', amount, 0))::DOUBLE AS sold, sum(coalesce(fee, 0))::DOUBLE AS fees,
       count(DISTINCT account_id) AS accounts
FROM (SELECT *, date_trunc('month', trade_ts)::DATE AS trade_month FROM dated_trades)
GROUP BY CUBE (asset, trade_month)
HAVING count(*) > 0
