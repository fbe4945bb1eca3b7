-- uses: holdings
SELECT asset, (row_number() OVER (PARTITION BY asset ORDER BY quantity DESC, account_id))::INTEGER AS place, account_id,
       quantity, quantity::DOUBLE / sum(quantity) OVER (PARTITION BY asset) AS held_share,
       count(*) OVER (PARTITION BY asset) AS holders
FROM holdings
QUALIFY place <= 10
