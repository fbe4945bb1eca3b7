-- uses: sale_pieces
SELECT account_id, year(sale.trade_ts)::INTEGER AS sale_year,
       coalesce(sum(shares * sale.unit_price) FILTER (priced), 0)::DOUBLE AS proceeds,
       coalesce(sum(shares * lot.unit_price) FILTER (priced), 0)::DOUBLE AS cost,
       coalesce(sum(shares / sale.quantity * coalesce(sale.fee, 0) + shares / lot.quantity * coalesce(lot.fee, 0))
                FILTER (priced), 0) AS fees,
       proceeds - cost - fees AS gain, count(*) FILTER (NOT priced) AS unpriced_pieces
FROM (SELECT *, sale.unit_price IS NOT NULL AND lot.unit_price IS NOT NULL AS priced FROM sale_pieces)
WHERE sale.trade_ts IS NOT NULL
GROUP BY account_id, sale_year
