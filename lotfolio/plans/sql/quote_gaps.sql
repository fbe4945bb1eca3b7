-- uses: closes
WITH priced AS (
    SELECT ticker, quote_date AS priced_on,
           lead(quote_date) OVER (PARTITION BY ticker ORDER BY quote_date) AS resumed_on
    FROM closes
    WHERE quote_date <= '2024-01-30'
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days,
       resumed_on IS NULL AS ongoing
FROM priced
JOIN (SELECT DISTINCT priced_on AS day FROM priced) ON day > priced_on AND day < coalesce(resumed_on, DATE '9999-12-31')
GROUP BY ticker, priced_on, resumed_on
