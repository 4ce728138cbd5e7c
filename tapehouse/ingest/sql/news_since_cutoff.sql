-- uses: news_records
SELECT payload_id, symbol, feed_position::INT AS feed_position, published_at, url, title
FROM news_records
WHERE published_at >= TIMESTAMP '2024-01-01'
QUALIFY row_number() OVER (PARTITION BY payload_id, symbol ORDER BY feed_position) <= 3
