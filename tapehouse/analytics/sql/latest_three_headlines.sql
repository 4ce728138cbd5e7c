-- uses: scored_articles
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY time_published DESC NULLS LAST, url))::INT AS place,
       url, title, time_published, source, overall_sentiment_label
FROM scored_articles QUALIFY place <= 3
