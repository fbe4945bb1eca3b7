-- uses: incremental_open_lots
SELECT *, cost / nullif(sum(cost) OVER (PARTITION BY account_id), 0) AS cost_share
FROM (
    SELECT account_id,
           CASE WHEN trade_ts IS NULL THEN 'undated'
                WHEN DATE '2024-01-30' - trade_ts::DATE <= 30 THEN 'month'
                WHEN DATE '2024-01-30' - trade_ts::DATE <= 365 THEN 'year'
                ELSE 'older' END AS age_band,
           count(*) AS lots, sum(quantity::DECIMAL(19, 6) * coalesce(unit_price, 0))::DOUBLE AS cost
    FROM incremental_open_lots
    GROUP BY ALL
)
