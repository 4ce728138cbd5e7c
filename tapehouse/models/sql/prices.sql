-- uses: bars
SELECT symbol, date, max(adjclose) AS price
FROM bars WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(adjclose) AND adjclose > 0 GROUP BY ALL
