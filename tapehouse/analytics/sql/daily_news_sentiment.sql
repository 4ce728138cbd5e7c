-- uses: scored_articles
SELECT symbol, time_published, count(*) AS articles, count(*) FILTER (score < 0) AS bearish,
       count(*) FILTER (score = 0) AS neutral, count(*) FILTER (score > 0) AS bullish,
       count(*) - count(score) AS unscored, count(DISTINCT source) AS sources, avg(score) AS mean_score
FROM scored_articles WHERE time_published IS NOT NULL GROUP BY ALL
