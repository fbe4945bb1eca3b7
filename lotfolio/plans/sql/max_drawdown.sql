-- uses: closes
WITH falls AS (
    SELECT ticker, quote_date, max(close_price) OVER (PARTITION BY ticker ORDER BY quote_date) AS peak,
           1 - close_price / peak AS depth
    FROM closes
),
worst AS (
    SELECT ticker, peak, depth, if(depth > 0, quote_date, NULL) AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, quote_date) = 1
)
SELECT ticker, depth AS max_drawdown,
       max(quote_date) FILTER (quote_date <= trough_date AND close_price = peak) AS peak_date, trough_date,
       min(quote_date) FILTER (quote_date > trough_date AND close_price >= peak) AS recovered_on
FROM worst JOIN closes USING (ticker)
GROUP BY ticker, depth, trough_date
