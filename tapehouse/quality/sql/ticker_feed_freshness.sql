WITH days (feed, symbol, date) AS (
    SELECT 'historical_data', symbol, date FROM historical_data
    UNION ALL SELECT 'daily_data', symbol, date FROM daily_data
    UNION ALL SELECT 'daily_quotes', symbol, timestamp FROM daily_quotes
    UNION ALL SELECT 'company_info_data', symbol, date FROM company_info_data
    UNION ALL SELECT 'news_data', symbol, date FROM news_data
), tracked AS (
    SELECT DISTINCT symbol,
           unnest(['historical_data', 'daily_data', 'daily_quotes', 'company_info_data', 'news_data']) AS feed
    FROM ticker_universe
)
SELECT symbol, feed, count(days.feed) AS row_count, max(date) AS last_date,
       (max(feed_date) - max(date))::INT AS days_behind
FROM tracked
LEFT JOIN days USING (symbol, feed)
LEFT JOIN (SELECT feed, max(date) AS feed_date FROM days GROUP BY ALL) USING (feed)
GROUP BY ALL
