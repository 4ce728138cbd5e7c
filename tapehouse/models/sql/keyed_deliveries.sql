SELECT md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS stock_id, *
FROM incoming_bars
