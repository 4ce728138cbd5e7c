-- uses: bars, missing_bar_gaps
WITH present AS (
    SELECT DISTINCT symbol, date FROM bars WHERE symbol IS NOT NULL AND date IS NOT NULL
), last_bars AS (
    SELECT symbol, max(date) AS last_bar FROM ticker_universe LEFT JOIN present USING (symbol) GROUP BY symbol
), windows (symbol, from_date, to_date) AS (
    SELECT symbol, gap_start, gap_end FROM missing_bar_gaps WHERE symbol IN (SELECT symbol FROM ticker_universe)
    UNION ALL
    SELECT symbol, min(date), max(date)
    FROM last_bars JOIN (SELECT DISTINCT date FROM present) ON last_bar IS NULL OR date > last_bar GROUP BY symbol
)
SELECT from_date, to_date, (place + 4) // 5 AS request, string_agg(symbol, ',' ORDER BY symbol) AS symbols
FROM (SELECT *, row_number() OVER (PARTITION BY from_date, to_date ORDER BY symbol) AS place FROM windows)
GROUP BY ALL
