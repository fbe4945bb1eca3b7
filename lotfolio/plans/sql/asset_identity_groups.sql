-- uses: tickers_in_force, white_space
WITH RECURSIVE links AS (
    SELECT asset, nullif(trim(ticker, characters), '') AS ticker FROM tickers, white_space WHERE asset IS NOT NULL
),
reached(origin, asset) AS (
    SELECT asset, asset FROM tickers_in_force
    UNION
    SELECT origin, onward.asset FROM reached JOIN links USING (asset) JOIN links onward USING (ticker)
)
SELECT origin AS asset, arg_max(reached.asset, seq) AS current_name, count(DISTINCT reached.asset) AS name_count,
       count(DISTINCT links.ticker) AS ticker_count
FROM reached JOIN tickers_in_force USING (asset) JOIN links USING (asset)
GROUP BY origin
