WITH entries AS (
    SELECT download_id, fetched_at, bar_times, unnest(series) AS item, generate_subscripts(series, 1) AS entry
    FROM bar_downloads
),
file_columns AS (
    SELECT * FROM entries
    WHERE item.ticker IS NOT NULL AND item.field_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, item.ticker, item.field_name ORDER BY entry DESC) = 1
),
places AS (SELECT *, unnest(bar_times) AS bar_time, generate_subscripts(bar_times, 1) AS place FROM file_columns),
bars AS (
    SELECT download_id, fetched_at, item.ticker AS ticker, bar_time, place,
           max(item.cells[place]) FILTER (item.field_name = 'Open') AS open_price,
           max(item.cells[place]) FILTER (item.field_name = 'High') AS high_price,
           max(item.cells[place]) FILTER (item.field_name = 'Low') AS low_price,
           max(item.cells[place]) FILTER (item.field_name = 'Close') AS close_price,
           max(item.cells[place]) FILTER (item.field_name = 'Volume') AS volume
    FROM places
    WHERE bar_time IS NOT NULL AND NOT isnan(item.cells[place])
    GROUP BY ALL
)
SELECT ticker, bar_time::DATE AS quote_date, open_price, high_price, low_price, close_price, volume, download_id,
       count(DISTINCT download_id) OVER rivals AS file_count
FROM bars
WHERE close_price IS NOT NULL
WINDOW rivals AS (PARTITION BY ticker, bar_time::DATE)
QUALIFY row_number() OVER (rivals ORDER BY fetched_at DESC, download_id DESC, bar_time DESC, place DESC) = 1
