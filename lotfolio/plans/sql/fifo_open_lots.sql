-- uses: sold_totals
WITH queue AS (
    SELECT buys.*, sum(quantity) OVER (PARTITION BY asset ORDER BY trade_ts NULLS LAST, trade_id)
                   - greatest(sold, 0) AS unsold
    FROM buys LEFT JOIN sold_totals USING (asset)
    WHERE quantity > 0
)
SELECT * EXCLUDE (unsold) REPLACE (least(quantity, unsold)::DECIMAL(18, 6) AS quantity) FROM queue WHERE unsold > 0
