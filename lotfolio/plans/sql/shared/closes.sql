SELECT *
FROM share_quotes
WHERE close_price > 0 AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY seq DESC) = 1
