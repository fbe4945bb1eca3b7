-- uses: closes
SELECT ticker, date_trunc('month', quote_date)::DATE AS bar_month, count(*)::INTEGER AS bars,
       arg_min(open_price, quote_date) FILTER (open_price > 0 AND isfinite(open_price)) AS open_price,
       max(high_price) FILTER (high_price > 0 AND isfinite(high_price)) AS high_price,
       min(low_price) FILTER (low_price > 0 AND isfinite(low_price)) AS low_price,
       arg_max(close_price, quote_date) AS close_price, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close
FROM closes
GROUP BY ticker, bar_month
