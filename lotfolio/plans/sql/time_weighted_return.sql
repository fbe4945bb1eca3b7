-- uses: account_monthly_statement
WITH months AS (
    SELECT *, lag(closing_value, 1, 0) OVER history + bought AS at_work,
           lag(unpriced, 1, 0) OVER history AS unpriced_before
    FROM account_monthly_statement
    WINDOW history AS (PARTITION BY account_id ORDER BY month_end)
)
SELECT account_id, year(month_end)::INTEGER AS return_year, count(*)::INTEGER AS months_counted,
       100 * (product((closing_value + sold) / at_work) - 1) AS return_pct
FROM months
WHERE at_work > 0 AND unpriced = 0 AND unpriced_before = 0
GROUP BY ALL
