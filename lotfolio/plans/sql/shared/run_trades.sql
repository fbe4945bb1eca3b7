-- uses: trades, unwanted_assets
SELECT day::DATE AS as_of, coalesce(booked_on <= day::DATE, true) AS is_booked, trades.*
FROM trades ANTI JOIN unwanted_assets USING (asset),
     generate_series(DATE '2024-01-23', DATE '2024-01-30', INTERVAL 1 DAY) days(day)
WHERE asset IS NOT NULL AND isodow(day) <= 5
