-- uses: bars
SELECT date, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
       count(DISTINCT [symbol]) AS stock_count
FROM (
    SELECT date, symbol, true AS was_stored FROM bars
    UNION ALL SELECT date, symbol, false FROM incoming_bars WHERE date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31'
)
GROUP BY ALL
