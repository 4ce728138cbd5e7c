-- uses: build_fact_stocks, newest_deliveries
SELECT *, count(*) AS stored_rows FROM (
    SELECT was.stock_id, was.symbol, was.date, arrival_id,
           unnest(['open', 'high', 'low', 'close', 'adjclose', 'vwap', 'volume', 'unadjustedvolume']) AS field,
           unnest([was.open, was.high, was.low, was.close, was.adjclose, was.vwap, was.volume, was.unadjustedvolume])
               AS stored_value,
           unnest([now.open, now.high, now.low, now.close, now.adjclose, now.vwap, now.volume, now.unadjustedvolume])
               AS delivered_value
    FROM newest_deliveries AS now
    JOIN build_fact_stocks AS was ON was.symbol IS NOT DISTINCT FROM now.symbol AND was.date IS NOT DISTINCT FROM now.date
)
WHERE stored_value IS DISTINCT FROM delivered_value
GROUP BY ALL
