-- uses: distinct_bars
SELECT symbol, date_trunc('month', date)::DATE AS month_start, first(open ORDER BY date) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume,
       sum(close * volume) / nullif(sum(volume), 0) AS average_price, count(*)::INT AS trading_days
FROM (
    FROM distinct_bars
    WHERE isfinite(COLUMNS('^(open|high|low|close)$')) AND COLUMNS('^(open|high|low|close)$') > 0 AND volume >= 0
)
GROUP BY ALL
