-- uses: account_pnl, unwanted_assets
SELECT * FROM account_pnl ANTI JOIN unwanted_assets USING (asset)
