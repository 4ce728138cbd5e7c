-- uses: price_returns
SELECT symbol, count(*) AS observations,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market FROM price_returns)
GROUP BY symbol HAVING count(*) >= 60
