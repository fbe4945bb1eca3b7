-- uses: share_returns, metal_closes
WITH metal_returns AS (
    SELECT metal, quote_date, least(greatest(close_price / previous - 1, -0.2), 0.2) AS metal_return
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY metal ORDER BY quote_date) AS previous FROM metal_closes)
    WHERE previous IS NOT NULL AND metal IN ('gold', 'silver', 'copper')
)
SELECT ticker, metal, count(*)::INTEGER AS common_days,
       CASE WHEN count(DISTINCT metal_return) > 1 THEN regr_slope(daily_return, metal_return) END AS beta,
       CASE WHEN count(DISTINCT metal_return) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, metal_return) END AS correlation
FROM share_returns JOIN metal_returns USING (quote_date)
WHERE quote_date BETWEEN '2021-01-30' AND '2024-01-30'
GROUP BY ticker, metal
HAVING count(*) >= 30
