-- uses: closes
SELECT ticker, quote_date, least(greatest(close_price / previous - 1, -0.2), 0.2) AS daily_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY quote_date) AS previous FROM closes)
WHERE previous IS NOT NULL
