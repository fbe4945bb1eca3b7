-- uses: holdings
WITH held AS (SELECT account_id, asset, count(*) OVER (PARTITION BY asset) AS holders FROM holdings)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS holders_both, a.holders AS holders_a, b.holders AS holders_b,
       count(*) * (SELECT count(DISTINCT account_id) FROM holdings) / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (account_id)
WHERE a.asset < b.asset
GROUP BY a.asset, b.asset, a.holders, b.holders
HAVING count(*) >= 5
