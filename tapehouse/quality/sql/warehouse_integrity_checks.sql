-- uses: bars, build_dim_company, build_dim_news
WITH companies AS (
    SELECT symbol FROM build_dim_company WHERE symbol IS NOT NULL
), checks (check_name, checked_rows, failed_rows) AS (
    SELECT 'fact_null_key', count(*), count(*) FILTER (symbol IS NULL OR date IS NULL) FROM bars
    UNION ALL SELECT 'fact_repeated_id', count(*), count(*) - count(DISTINCT [symbol, date::VARCHAR]) FROM bars
    UNION ALL
    SELECT 'fact_without_company', count(*), count(symbol) FILTER (symbol NOT IN (FROM companies)) FROM bars
    UNION ALL
    SELECT 'company_null_key', count(*), count(*) FILTER (symbol IS NULL OR date IS NULL) FROM build_dim_company
    UNION ALL SELECT 'news_null_key', count(*), count(*) FILTER (symbol IS NULL OR url IS NULL) FROM build_dim_news
    UNION ALL
    SELECT 'news_without_company', count(*), count(symbol) FILTER (symbol NOT IN (FROM companies)) FROM build_dim_news
    UNION ALL
    SELECT 'news_unknown_label', count(*), count(*) - count(*) FILTER (
               overall_sentiment_label IN ('Bearish', 'Somewhat-Bearish', 'Neutral', 'Somewhat-Bullish', 'Bullish'))
    FROM build_dim_news
    UNION ALL SELECT 'news_published_after_load', count(*), count(*) FILTER (time_published > date) FROM build_dim_news
)
SELECT *, failed_rows = 0 AS passed FROM checks
