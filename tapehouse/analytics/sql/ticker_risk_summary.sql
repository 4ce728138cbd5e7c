-- uses: price_returns
WITH moments AS (
    SELECT symbol, count(*) AS observations, avg(daily_return) * 252 AS annual_return,
           stddev_samp(daily_return) * sqrt(252) AS annual_volatility,
           sqrt(avg(least(daily_return, 0) ** 2) * 252) AS downside,
           list(-daily_return ORDER BY daily_return)[:(count(*) + 19) // 20] AS worst_losses
    FROM price_returns GROUP BY symbol HAVING count(*) >= 60
)
SELECT symbol, observations, annual_return, annual_volatility,
       annual_return / nullif(annual_volatility, 0) AS sharpe_ratio,
       annual_return / nullif(downside, 0) AS sortino_ratio,
       list_min(worst_losses) AS value_at_risk, list_avg(worst_losses) AS expected_shortfall
FROM moments
