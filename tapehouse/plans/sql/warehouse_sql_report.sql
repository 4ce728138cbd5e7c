-- uses: merge_fact_stocks, build_dim_company, build_dim_news
WITH sectors AS (
    SELECT DISTINCT ON (symbol) symbol, sector FROM build_dim_company WHERE date IS NOT NULL ORDER BY date DESC
), events AS (
    SELECT symbol, date AS day, true AS is_fact, if(row_number() OVER (
        PARTITION BY symbol, date ORDER BY traded DESC NULLS LAST) = 1, traded, NULL) AS traded
    FROM (
        SELECT *, if(isfinite(close) AND close > 0 AND unadjustedvolume > 0, close * unadjustedvolume, NULL) AS traded
        FROM merge_fact_stocks
    )
    UNION ALL SELECT symbol, time_published, false, NULL FROM build_dim_news
)
SELECT sector, date_trunc('month', day)::DATE AS month_start, count(*) FILTER (is_fact) AS fact_rows,
       count(DISTINCT symbol) FILTER (is_fact) AS tickers, coalesce(sum(traded), 0) AS traded_value,
       count(*) FILTER (NOT is_fact) AS news_rows
FROM events LEFT JOIN sectors USING (symbol) WHERE symbol IS NOT NULL AND day IS NOT NULL GROUP BY ALL
