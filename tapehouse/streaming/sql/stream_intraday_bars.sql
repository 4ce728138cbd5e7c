-- uses: quote_records
SELECT symbol, time_bucket(INTERVAL 30 MINUTES, make_timestamp(timestamp * 1000000)) AS window_start,
       first(price ORDER BY timestamp, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, price) AS close, count(*) AS ticks
FROM (SELECT DISTINCT symbol, timestamp, price FROM quote_records)
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 GROUP BY ALL
