-- uses: closes
SELECT ticker, quote_date, close_price, list_median(list(close_price) OVER around) AS local_median
FROM closes
WINDOW around AS (PARTITION BY ticker ORDER BY quote_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(close_price) OVER around >= 4 AND (close_price > 2 * local_median OR close_price < local_median / 2)
