-- uses: prices
WITH month_ends AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(price, date) AS price
    FROM prices GROUP BY ALL
), signals AS (
    SELECT m0.symbol, m0.month_start, m1.price / m4.price - 1 AS momentum, m0.price / m1.price - 1 AS outcome
    FROM month_ends AS m0
    JOIN month_ends AS m1 ON m1.symbol = m0.symbol AND m1.month_start = m0.month_start - INTERVAL 1 MONTH
    JOIN month_ends AS m4 ON m4.symbol = m0.symbol AND m4.month_start = m0.month_start - INTERVAL 4 MONTHS
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) AS place,
           count(*) OVER (PARTITION BY month_start) AS total
    FROM signals
)
SELECT month_start, (5 * (place - 1) // total + 1)::INT AS quintile, count(*) AS symbols,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_return
FROM placed GROUP BY ALL
