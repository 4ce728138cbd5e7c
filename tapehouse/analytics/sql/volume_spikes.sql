-- uses: bars
SELECT *, avg(volume) OVER earlier AS average_volume, volume / average_volume AS spike_ratio
FROM (
    SELECT symbol, date, max(volume) AS volume FROM bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND bars.volume >= 0 GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND average_volume > 0 AND volume::HUGEINT * 20 > 3 * sum(volume) OVER earlier
