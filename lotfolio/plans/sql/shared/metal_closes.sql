SELECT metal, unit_divisor, quote_date, close_price
FROM metal_quotes JOIN instruments USING (ticker)
WHERE close_price > 0 AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY metal, quote_date ORDER BY seq DESC) = 1
