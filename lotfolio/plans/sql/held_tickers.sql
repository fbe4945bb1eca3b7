-- uses: position_summary, symbols
SELECT DISTINCT ticker FROM position_summary JOIN symbols USING (asset)
