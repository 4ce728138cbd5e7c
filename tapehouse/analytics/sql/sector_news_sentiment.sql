-- uses: scored_articles
WITH sectors AS (
    SELECT symbol, last(sector ORDER BY date, sector) AS sector FROM company_info_data AS company
    WHERE date IS NOT NULL AND company.sector IS NOT NULL GROUP BY symbol
), weekly AS (
    SELECT symbol, date_trunc('week', time_published)::DATE AS week_start, count(*) AS articles, avg(score) AS tone
    FROM scored_articles WHERE time_published IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT upper(sector) AS sector, week_start, count(*) AS tickers, sum(articles)::BIGINT AS articles,
       count(*) FILTER (tone > 0) AS bullish_tickers, count(*) FILTER (tone < 0) AS bearish_tickers,
       avg(tone) AS mean_score
FROM weekly JOIN sectors USING (symbol) GROUP BY ALL
