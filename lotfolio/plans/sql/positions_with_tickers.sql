-- uses: position_summary, tickers_in_force
SELECT position_summary.*, ticker FROM position_summary LEFT JOIN tickers_in_force USING (asset)
