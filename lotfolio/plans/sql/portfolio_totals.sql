-- uses: portfolio_valuation
SELECT *, format('{:,.2f}', invested) AS invested_text, format('{:,.2f}', current_value) AS current_value_text,
       format('{:,.2f}', profit) AS profit_text
FROM (
    SELECT coalesce(sum(cost_basis), 0) AS invested, coalesce(sum(market_value), 0) AS current_value,
           coalesce(sum(pnl), 0) AS profit
    FROM portfolio_valuation
)
