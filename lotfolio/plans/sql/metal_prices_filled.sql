-- uses: metal_closes, positive_rates
WITH days AS (
    SELECT metal, unit_divisor, day::DATE AS day
    FROM (SELECT metal, unit_divisor, min(quote_date) AS first_day FROM metal_closes GROUP BY ALL),
         generate_series(DATE '2021-01-30', DATE '2024-01-30', INTERVAL 1 DAY) calendar(day)
    WHERE unit_divisor > 0 AND day >= first_day
)
SELECT days.metal, day AS quote_date,
       if(day - c.quote_date <= 6 AND day - r.quote_date <= 6, close_price / rate / days.unit_divisor, NULL) AS price,
       if(day - c.quote_date <= 6, c.quote_date, NULL) AS close_date,
       if(day - r.quote_date <= 6, r.quote_date, NULL) AS rate_date
FROM days
ASOF LEFT JOIN metal_closes c ON days.metal = c.metal AND day >= c.quote_date
ASOF LEFT JOIN (SELECT * FROM positive_rates WHERE pair = 'EURUSD=X') r ON day >= r.quote_date
