SELECT symbol, time_published + later::INT AS window_end, count(DISTINCT url) AS articles,
       count(DISTINCT url) FILTER (overall_sentiment_label IN ('Bullish', 'Somewhat-Bullish')) AS bullish,
       count(DISTINCT url) FILTER (overall_sentiment_label IN ('Bearish', 'Somewhat-Bearish')) AS bearish
FROM (SELECT *, unnest(range(7)) AS later FROM news_data)
WHERE symbol IS NOT NULL AND url IS NOT NULL AND time_published IS NOT NULL GROUP BY ALL
