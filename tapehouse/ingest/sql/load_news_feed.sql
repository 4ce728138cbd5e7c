-- uses: news_records
SELECT symbol, date, title, url, published_at::DATE AS time_published, summary, source, overall_sentiment_label
FROM news_records
WHERE feed_position <= 3 AND payload_id NOT IN (SELECT payload_id FROM news_records WHERE is_faulty)
