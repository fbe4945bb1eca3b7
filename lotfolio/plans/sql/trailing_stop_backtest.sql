-- uses: closes, price_spikes, symbols
WITH history AS (
    SELECT ticker, quote_date, close_price, arg_max(close_price, quote_date) OVER (PARTITION BY ticker) AS last_price,
           quote_date = max(quote_date) OVER (PARTITION BY ticker) AS is_last
    FROM closes ANTI JOIN price_spikes USING (ticker, quote_date)
    WHERE quote_date <= '2024-01-30'
),
purchases AS (
    SELECT trade_id, account_id, ticker, trade_ts::DATE AS entered, quantity FROM buys JOIN symbols USING (asset)
    WHERE quantity > 0
),
entries AS (SELECT ticker, entered FROM purchases INTERSECT SELECT ticker, quote_date FROM history),
replayed AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker, entered ORDER BY quote_date) AS peak_price,
           close_price <= 0.8::DOUBLE * peak_price AS stopped
    FROM entries JOIN history USING (ticker)
    WHERE quote_date >= entered
),
exits AS (
    SELECT * FROM replayed WHERE stopped OR is_last
    QUALIFY row_number() OVER (PARTITION BY ticker, entered ORDER BY quote_date) = 1
)
SELECT trade_id, account_id, ticker, stopped, quote_date AS exit_date, close_price AS exit_price, peak_price,
       quantity * (close_price - last_price) AS advantage
FROM purchases JOIN exits USING (ticker, entered)
