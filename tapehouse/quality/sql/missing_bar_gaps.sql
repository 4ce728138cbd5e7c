-- uses: bars
WITH present AS (
    SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM (SELECT DISTINCT symbol, date FROM bars WHERE symbol IS NOT NULL AND date IS NOT NULL)
)
SELECT symbol, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*)::INT AS missing_days
FROM present JOIN (SELECT DISTINCT date AS market_day FROM present) ON market_day > date AND market_day < next_date
GROUP BY symbol, date
