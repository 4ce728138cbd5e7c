-- uses: prices
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak, 1 - price / peak AS drawdown FROM prices
), worst AS (
    SELECT symbol, drawdown, peak, CASE WHEN drawdown > 0 THEN date END AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
)
SELECT symbol, drawdown AS max_drawdown, max(date) FILTER (date < trough_date AND price = peak) AS peak_date,
       trough_date, min(date) FILTER (date > trough_date AND price >= peak) AS recovery_date
FROM worst JOIN prices USING (symbol) GROUP BY symbol, drawdown, trough_date
