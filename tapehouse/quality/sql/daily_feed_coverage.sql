WITH days (feed, symbol, date) AS (
    SELECT 'historical_data', symbol, date FROM historical_data
    UNION ALL SELECT 'daily_data', symbol, date FROM daily_data
    UNION ALL SELECT 'daily_quotes', symbol, timestamp FROM daily_quotes
), counted AS (
    SELECT feed, date, count(*) AS row_count, count(DISTINCT symbol) AS tickers
    FROM days WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT DISTINCT feed, date
    FROM (SELECT feed, min(date) AS first_date, max(date) AS last_date FROM counted GROUP BY feed)
    JOIN (SELECT date + unnest(range(15))::INT AS date FROM counted) ON date BETWEEN first_date AND last_date
), expected AS (
    SELECT feed, date, coalesce(row_count, 0) AS row_count, coalesce(tickers, 0) AS tickers,
           date NOT IN (SELECT date FROM counted) AS is_silent
    FROM spans LEFT JOIN counted USING (feed, date)
    WHERE NOT is_silent OR isodow(date) <= 5
)
SELECT * EXCLUDE (is_silent),
       NOT is_silent AND coalesce(tickers < 0.97::DOUBLE * usual_tickers, tickers = 0) AS is_short, is_silent
FROM (
    SELECT *, avg(nullif(tickers, 0)) OVER earlier AS usual_tickers FROM expected
    WINDOW earlier AS (PARTITION BY feed ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
