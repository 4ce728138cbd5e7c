-- The latest load of each article under each ticker, with the score of its label.
SELECT *, list_position(['Bearish', 'Somewhat-Bearish', 'Neutral', 'Somewhat-Bullish', 'Bullish'],
                        overall_sentiment_label) - 3 AS score
FROM (
    SELECT DISTINCT ON (symbol, url) * FROM news_data
    WHERE symbol IS NOT NULL AND url IS NOT NULL ORDER BY ALL DESC NULLS LAST
)
