-- uses: sale_pieces
SELECT sale.trade_id AS sell_id, lot.trade_id AS buy_id, account_id, asset, shares::DECIMAL(18, 6) AS quantity,
       (shares * (sale.unit_price - lot.unit_price))::DOUBLE AS gain,
       (sale.trade_date - lot.trade_date)::INTEGER AS days_held
FROM sale_pieces
