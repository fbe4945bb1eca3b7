-- uses: trades, duplicate_trades, symbols, asset_identity_groups, white_space
WITH spellings AS (
    SELECT lower(nfc_normalize(trim(asset, characters))) AS spelling, arg_max(asset, seq) AS listed_name
    FROM symbols, white_space GROUP BY ALL
),
judged AS (
    SELECT side, trade_id, t.account_id, t.asset AS original_asset,
           CASE WHEN coalesce(trim(t.asset, characters), '') = '' THEN 'no_asset'
                WHEN coalesce(quantity, 0) = 0 OR (quantity < 0 AND side = 'buy') THEN 'bad_quantity'
                WHEN original_id IS NOT NULL THEN 'duplicate'
                ELSE 'kept' END AS status,
           if(t.asset IN (SELECT asset FROM tickers), NULL, lower(nfc_normalize(trim(t.asset, characters)))) AS spelling
    FROM trades t LEFT JOIN duplicate_trades USING (side, trade_id), white_space
),
respelt AS (SELECT *, coalesce(listed_name, original_asset) AS asset FROM judged LEFT JOIN spellings USING (spelling))
SELECT side, trade_id, account_id, original_asset,
       if(status = 'kept', coalesce(current_name, asset), NULL) AS clean_asset, status
FROM respelt LEFT JOIN asset_identity_groups USING (asset)
