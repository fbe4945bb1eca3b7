-- uses: ticker_map_json, symbols, white_space
WITH files AS (SELECT asset, nullif(trim(ticker, characters), '') AS file_ticker FROM ticker_map_json, white_space)
SELECT asset, file_ticker, ticker AS table_ticker,
       CASE WHEN ticker IS NULL THEN 'file_only' WHEN file_ticker IS NULL THEN 'table_only' ELSE 'conflict' END AS kind
FROM files FULL JOIN symbols USING (asset)
WHERE file_ticker IS DISTINCT FROM ticker
