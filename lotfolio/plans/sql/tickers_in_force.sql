SELECT asset, seq, ticker
FROM tickers
WHERE asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY seq DESC) = 1
