-- uses: closes
SELECT *, CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
          AS volatility
FROM (
    SELECT ticker, quote_date, close_price, close_price / lag(close_price) OVER history - 1 AS daily_return,
           close_price / first_value(close_price) OVER history - 1 AS total_return
    FROM closes
    WINDOW history AS (PARTITION BY ticker ORDER BY quote_date)
)
WINDOW recent AS (PARTITION BY ticker ORDER BY quote_date ROWS 19 PRECEDING)
