-- uses: prices
WITH averages AS (
    SELECT *, avg(price) OVER (days ROWS 49 PRECEDING) AS avg_50, avg(price) OVER (days ROWS 199 PRECEDING) AS avg_200
    FROM prices WINDOW days AS (PARTITION BY symbol ORDER BY date) QUALIFY row_number() OVER days >= 200
)
SELECT symbol, date, if(avg_50 - avg_200 > avg_200 * 1e-9, 'up', 'down') AS direction, price, avg_50, avg_200
FROM averages QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
