-- uses: build_fact_stocks, build_dim_company, build_dim_news
WITH models (model, materialization) AS (
    VALUES ('stg_historical_data', 'view'), ('stg_daily_data', 'view'), ('stg_company_info_data', 'view'),
           ('stg_news_data', 'view'), ('fact_stocks', 'incremental'), ('dim_company', 'table'), ('dim_news', 'table')
), contents (model, id, date) AS (
    SELECT unnest(['stg_historical_data', 'fact_stocks']), stock_id, date FROM stage_historical_bars
    UNION ALL SELECT unnest(['stg_daily_data', 'fact_stocks']), stock_id, date FROM stage_daily_bars
    UNION ALL SELECT unnest(['stg_company_info_data', 'dim_company']), company_id, date FROM build_dim_company
    UNION ALL SELECT unnest(['stg_news_data', 'dim_news']), news_id, date FROM build_dim_news
)
SELECT model, materialization, count(id) AS row_count, count(DISTINCT id) AS id_count, min(date) AS first_date,
       max(date) AS last_date
FROM models LEFT JOIN contents USING (model) GROUP BY ALL
