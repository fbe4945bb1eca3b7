-- uses: normalize_bars
SELECT ticker, quote_date, close_price, download_id
FROM (
    SELECT ticker, quote_date, close_price, seq FROM share_quotes WHERE NOT isnan(close_price)
    UNION ALL BY NAME
    SELECT normalize_bars.*, fetched_at FROM normalize_bars JOIN bar_downloads USING (download_id)
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, quote_date ORDER BY fetched_at DESC NULLS LAST, download_id DESC, seq DESC
) = 1
