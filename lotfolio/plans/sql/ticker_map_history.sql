-- uses: white_space
WITH entries AS (
    SELECT asset, seq, nullif(trim(ticker, characters), '') AS ticker FROM tickers, white_space WHERE asset IS NOT NULL
),
changes AS (
    SELECT * FROM entries
    WINDOW history AS (PARTITION BY asset ORDER BY seq)
    QUALIFY row_number() OVER history = 1 OR ticker IS DISTINCT FROM lag(ticker) OVER history
)
SELECT asset, seq AS from_seq, lead(seq) OVER (PARTITION BY asset ORDER BY seq) AS to_seq, ticker,
       to_seq IS NULL AS is_current
FROM changes
