-- uses: positions_with_prices, symbols
WITH older AS (
    SELECT ticker, arg_max(close_price, (quote_date, seq)) AS last_price, max(quote_date) AS price_date
    FROM share_quotes
    WHERE quote_date <= '2024-01-30' AND NOT isnan(close_price)
    GROUP BY ticker
)
SELECT asset, total_quantity AS quantity,
       CASE WHEN price_date IS NOT NULL THEN 'stale'
            WHEN symbols.ticker IS NOT NULL THEN 'never_quoted'
            WHEN asset IN (SELECT asset FROM tickers) THEN 'no_ticker'
            ELSE 'unknown_name' END AS reason,
       symbols.ticker, older.last_price, price_date
FROM positions_with_prices held LEFT JOIN symbols USING (asset) LEFT JOIN older ON older.ticker = symbols.ticker
WHERE held.last_price IS NULL
