-- uses: prices
SELECT *, max(price) OVER whole AS year_high, min(price) OVER whole AS year_low,
       coalesce(price > max(price) OVER earlier, false) AS new_high,
       coalesce(price < min(price) OVER earlier, false) AS new_low
FROM prices
WINDOW whole AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING EXCLUDE CURRENT ROW)
