-- uses: build_dim_news
WITH loads AS (
    SELECT DISTINCT symbol, url, date,
           md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(url, '_dbt_utils_surrogate_key_null_') || '-'
               || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS news_id
    FROM news_data
)
SELECT loads.news_id AS old_news_id, latest.news_id AS current_news_id, loads.symbol, loads.url, loads.date AS old_date,
       latest.date AS current_load_date
FROM loads
JOIN build_dim_news AS latest ON loads.symbol IS NOT DISTINCT FROM latest.symbol
                             AND loads.url IS NOT DISTINCT FROM latest.url
WHERE loads.news_id <> latest.news_id
