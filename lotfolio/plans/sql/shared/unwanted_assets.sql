-- uses: white_space
SELECT DISTINCT buys.asset
FROM buys, excluded_assets, white_space
WHERE trim(buys.asset, characters) = trim(excluded_assets.asset, characters)
