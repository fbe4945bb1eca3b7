-- uses: account_valuation
WITH weighted AS (
    SELECT *, CASE WHEN market_value > 0
                   THEN market_value / sum(market_value) FILTER (market_value > 0) OVER (PARTITION BY account_id)
              END AS weight
    FROM account_valuation
)
SELECT account_id, count(*) AS positions, count(*) FILTER (last_price IS NULL) AS unpriced,
       coalesce(sum(cost_basis), 0) AS invested, coalesce(sum(market_value), 0) AS current_value,
       coalesce(sum(pnl), 0) AS profit, max(weight) AS top_weight, sum(weight * weight) AS concentration
FROM weighted
GROUP BY account_id
