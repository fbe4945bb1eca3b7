-- uses: trades
SELECT side, count(*) AS row_count FROM trades GROUP BY side
