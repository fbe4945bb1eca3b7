-- uses: company_urls_csv, ticker_map_json, symbols, white_space
WITH names AS (
    SELECT company FROM company_urls_csv UNION SELECT asset FROM ticker_map_json UNION SELECT asset FROM tickers
),
filed AS (SELECT asset, nullif(trim(ticker, characters), '') AS ticker FROM ticker_map_json, white_space)
SELECT company, coalesce(symbols.ticker, filed.ticker) AS ticker,
       CASE WHEN symbols.ticker IS NOT NULL THEN 'table' WHEN filed.ticker IS NOT NULL THEN 'file' END AS ticker_source,
       url
FROM names LEFT JOIN company_urls_csv USING (company)
LEFT JOIN symbols ON symbols.asset = company
LEFT JOIN filed ON filed.asset = company
WHERE company IS NOT NULL
