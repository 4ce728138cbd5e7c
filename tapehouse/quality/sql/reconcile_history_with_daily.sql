WITH history AS (
    SELECT symbol, date, count(*) AS history_rows, max(close) AS history_close FROM historical_data
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close) GROUP BY ALL
), daily AS (
    SELECT symbol, date, count(*) AS daily_rows, max(close) AS daily_close FROM daily_data
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close) GROUP BY ALL
)
SELECT symbol, date, coalesce(history_rows, 0) AS history_rows, coalesce(daily_rows, 0) AS daily_rows, history_close,
       daily_close,
       CASE WHEN daily_close IS NULL THEN 'history_only' WHEN history_close IS NULL THEN 'daily_only'
            WHEN history_close = daily_close THEN 'match' ELSE 'differs' END AS status
FROM history FULL JOIN daily USING (symbol, date)
WHERE date IN (SELECT date FROM history INTERSECT SELECT date FROM daily)
