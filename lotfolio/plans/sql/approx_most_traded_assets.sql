-- uses: dated_trades
SELECT year(trade_ts)::INTEGER AS trade_year, asset, count(*) AS estimated_trades,
       (sum(count(*)) OVER (PARTITION BY trade_year))::BIGINT AS year_trades
FROM dated_trades
GROUP BY trade_year, asset
QUALIFY estimated_trades * 1000 >= year_trades
