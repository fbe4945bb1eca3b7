-- uses: trade_import
SELECT * EXCLUDE (accepted) FROM trade_import WHERE accepted
