-- uses: dated_trades
SELECT asset, trade_date, count(*) AS trades, sum(if(side = 'buy', quantity, 0))::DECIMAL(28, 6) AS bought_quantity,
       sum(if(side = 'sell', quantity, 0))::DECIMAL(28, 6) AS sold_quantity, sum(amount)::DOUBLE AS turnover,
       sum(coalesce(fee, 0))::DOUBLE AS fees
FROM dated_trades
GROUP BY asset, trade_date
