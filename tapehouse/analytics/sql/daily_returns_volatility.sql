-- uses: prices, price_returns
SELECT *, CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
          AS volatility_20
FROM prices LEFT JOIN price_returns USING (symbol, date, price)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
