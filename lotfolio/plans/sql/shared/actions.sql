-- uses: symbols
SELECT asset, announced.*
FROM (
    SELECT * FROM corporate_actions WHERE ex_date <= DATE '2024-01-30'
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY seq DESC) = 1
) announced JOIN symbols USING (ticker)
