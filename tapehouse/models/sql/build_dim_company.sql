SELECT md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(date::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS company_id,
       * NOT LIKE '%rating%',
       if(-1 IN (analystratingstrongbuy, analystratingbuy), -1, analystratingstrongbuy + analystratingbuy)
           AS analyst_rating_buy,
       analystratinghold,
       if(-1 IN (analystratingstrongsell, analystratingsell), -1, analystratingstrongsell + analystratingsell)
           AS analyst_rating_sell
FROM (SELECT DISTINCT ON (symbol, date) * FROM company_info_data ORDER BY ALL DESC NULLS LAST)
