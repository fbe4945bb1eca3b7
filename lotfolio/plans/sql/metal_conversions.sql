-- uses: metal_history, fx_history
SELECT quote_date, metal, ticker, unit_divisor, close_price, rate,
       close_price / nullif(rate, 0) / nullif(unit_divisor, 0) AS price
FROM metal_history LEFT JOIN fx_history USING (quote_date)
