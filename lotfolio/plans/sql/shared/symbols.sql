-- uses: tickers_in_force, white_space
SELECT asset, seq, trim(ticker, characters) AS ticker
FROM tickers_in_force, white_space
WHERE trim(ticker, characters) <> ''
