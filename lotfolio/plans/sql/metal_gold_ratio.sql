-- uses: metal_closes
WITH ounces AS (
    SELECT metal, quote_date, close_price / unit_divisor AS price
    FROM metal_closes
    WHERE unit_divisor > 0 AND quote_date BETWEEN '2021-01-30' AND '2024-01-30'
),
ratios AS (
    SELECT other.metal, quote_date, gold.price / other.price AS ratio
    FROM ounces gold JOIN ounces other USING (quote_date)
    WHERE gold.metal = 'gold' AND other.metal <> 'gold'
)
SELECT *, CASE WHEN count(*) OVER past >= 20 AND min(ratio) OVER past < max(ratio) OVER past
               THEN (ratio - avg(ratio) OVER past) / stddev_samp(ratio) OVER past END AS z_score
FROM ratios
WINDOW past AS (PARTITION BY metal ORDER BY quote_date RANGE INTERVAL 364 DAYS PRECEDING)
