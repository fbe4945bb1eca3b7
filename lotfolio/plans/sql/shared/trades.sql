SELECT 'buy' AS side, * FROM buys
UNION ALL
SELECT 'sell', * FROM sells
