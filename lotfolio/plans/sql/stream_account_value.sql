-- uses: holdings, symbols, stream_latest_close
SELECT account_id, count(*) AS positions, count(*) FILTER (last_price IS NULL) AS unpriced,
       coalesce(sum(quantity * last_price), 0) AS current_value
FROM holdings LEFT JOIN symbols USING (asset) LEFT JOIN stream_latest_close USING (ticker)
GROUP BY account_id
