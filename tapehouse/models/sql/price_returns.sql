-- uses: prices
SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
FROM prices QUALIFY daily_return IS NOT NULL
