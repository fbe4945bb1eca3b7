WITH entries AS (
    SELECT download_id, bar_times, generate_subscripts(series, 1) AS entry, unnest(series, max_depth := 2)
    FROM bar_downloads
),
bars AS (
    SELECT download_id, ticker, entry, generate_subscripts(cells, 1) AS cell, unnest(cells) AS close_price,
           unnest(bar_times) AS bar_time
    FROM entries
    WHERE field_name = 'Close' AND ticker IS NOT NULL
)
SELECT download_id, ticker, bar_time::DATE AS quote_date, close_price
FROM bars
WHERE bar_time IS NOT NULL AND NOT isnan(close_price)
QUALIFY row_number() OVER (
    PARTITION BY download_id, ticker, quote_date ORDER BY bar_time DESC, entry DESC, cell DESC
) = 1
