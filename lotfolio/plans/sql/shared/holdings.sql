-- uses: incremental_open_lots
SELECT account_id, asset, sum(quantity)::DECIMAL(28, 6) AS quantity FROM incremental_open_lots GROUP BY ALL
