-- uses: valid_trades
SELECT * FROM valid_trades WHERE trade_ts IS NOT NULL
