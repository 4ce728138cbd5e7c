-- uses: history_feed_to_fact, quote_feed_to_fact, overview_feed_to_dim_company, news_feed_to_dim_news
-- uses: build_dim_company, build_dim_news
WITH changes (table_name, rows_before, rows_after, last_date) AS (
    SELECT 'historical_data', count(*), count(*), max(date) FROM historical_data
    UNION ALL SELECT 'historical_data', 0, count(*), max(date) FROM load_price_history
    UNION ALL SELECT 'daily_data', count(*), count(*), max(date) FROM daily_data
    UNION ALL SELECT 'daily_data', 0, count(*), max(timestamp) FROM load_daily_quotes
    UNION ALL SELECT 'daily_quotes', count(*), count(*), max(timestamp) FROM daily_quotes
    UNION ALL SELECT 'daily_quotes', 0, count(*), max(timestamp) FROM load_daily_quotes
    UNION ALL SELECT 'company_info_data', count(*), count(*), max(date) FROM company_info_data
    UNION ALL SELECT 'company_info_data', 0, count(*), max(date) FROM load_company_overviews
    UNION ALL SELECT 'news_data', count(*), count(*), max(date) FROM news_data
    UNION ALL SELECT 'news_data', 0, count(*), max(date) FROM load_news_feed
    UNION ALL SELECT 'fact_stocks', count(*), count(*), max(date) FROM bars
    UNION ALL SELECT 'fact_stocks', 0, count(*), max(date) FROM history_feed_to_fact
    UNION ALL SELECT 'fact_stocks', 0, count(*), max(date) FROM quote_feed_to_fact
    UNION ALL SELECT 'dim_company', count(*), 0, NULL FROM build_dim_company
    UNION ALL SELECT 'dim_company', 0, count(*), max(date) FROM overview_feed_to_dim_company
    UNION ALL SELECT 'dim_news', count(*), 0, NULL FROM build_dim_news
    UNION ALL SELECT 'dim_news', 0, count(*), max(date) FROM news_feed_to_dim_news
)
SELECT table_name, sum(rows_before)::BIGINT AS rows_before, sum(rows_after)::BIGINT AS rows_after,
       max(last_date) AS last_date
FROM changes GROUP BY ALL
