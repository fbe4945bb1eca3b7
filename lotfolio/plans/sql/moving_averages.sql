-- uses: closes
WITH means AS (
    SELECT ticker, quote_date,
           CASE WHEN row_number() OVER history >= 20
                THEN avg(close_price) OVER (history ROWS 19 PRECEDING) END AS mean_20,
           CASE WHEN row_number() OVER history >= 50
                THEN avg(close_price) OVER (history ROWS 49 PRECEDING) END AS mean_50,
           list_reduce(list(close_price) OVER history, lambda mean, price: mean + (price - mean) * 2 / 21) AS smoothed
    FROM closes
    WINDOW history AS (PARTITION BY ticker ORDER BY quote_date)
)
SELECT * EXCLUDE (bullish),
       CASE WHEN bullish <> lag(bullish) OVER (PARTITION BY ticker ORDER BY quote_date)
            THEN if(bullish, 'up', 'down') END AS crossing
FROM (SELECT *, mean_20 > mean_50 * (1 + 1e-9) AS bullish FROM means)
