WITH members AS (
    SELECT account_id, asset, count(*) OVER (PARTITION BY account_id) AS assets
    FROM (SELECT DISTINCT account_id, asset FROM buys WHERE asset IS NOT NULL AND quantity > 0)
    QUALIFY assets >= 5
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_assets,
       count(*) / (a.assets + b.assets - count(*)) AS similarity
FROM members a JOIN members b USING (asset)
WHERE a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.assets, b.assets
HAVING similarity >= 0.75
