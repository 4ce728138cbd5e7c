-- uses: load_news_feed
WITH staged AS (SELECT * FROM news_data UNION ALL BY NAME SELECT * FROM load_news_feed)
SELECT md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(url, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS news_id, * EXCLUDE (date), date
FROM (SELECT DISTINCT ON (symbol, url) * FROM staged ORDER BY ALL DESC NULLS LAST)
