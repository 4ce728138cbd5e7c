SELECT md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(url, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS news_id, * EXCLUDE (date), date
FROM (SELECT DISTINCT ON (symbol, url) * FROM news_data ORDER BY ALL DESC NULLS LAST)
