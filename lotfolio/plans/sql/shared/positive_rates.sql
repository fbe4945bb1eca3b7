SELECT pair, quote_date, arg_max(rate, seq) AS rate
FROM fx_rates
WHERE rate > 0 AND isfinite(rate)
GROUP BY ALL
