-- uses: position_pnl, unwanted_assets
SELECT * FROM position_pnl ANTI JOIN unwanted_assets USING (asset)
