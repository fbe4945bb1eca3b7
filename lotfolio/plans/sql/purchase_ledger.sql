SELECT trade_id, account_id, asset, trade_ts, quantity, unit_price, fee, booked_on, note FROM buys
