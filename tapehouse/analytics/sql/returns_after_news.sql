-- uses: prices, scored_articles
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS step FROM prices
), based AS (
    SELECT base.*, overall_sentiment_label AS label, unnest([1, 5, 20]) AS horizon
    FROM scored_articles AS article
    ASOF JOIN numbered AS base ON article.symbol = base.symbol AND article.time_published >= base.date
    WHERE score IS NOT NULL
)
SELECT label, horizon, count(*) AS articles, avg(later.price / based.price - 1) AS mean_return,
       avg((later.price / based.price - 1 > 0)::INT) AS share_up
FROM based JOIN numbered AS later ON later.symbol = based.symbol AND later.step = based.step + horizon GROUP BY ALL
