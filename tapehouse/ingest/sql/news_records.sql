-- Every article of every news payload, and one row without a position for each missing map or feed.
WITH documents AS (
    SELECT payload_id, fetched_at::DATE AS date, CASE WHEN json_valid(body) THEN body END AS document FROM news_payloads
), tickers AS (
    SELECT payload_id, date, unnest(json_keys(document)) AS symbol, unnest(json_extract(document, '$.*')) AS ticker
    FROM documents
), fields AS (
    SELECT *, entry -> 'title' AS title, entry -> 'url' AS url, entry -> 'summary' AS summary,
           entry -> 'source' AS source, entry -> 'overall_sentiment_label' AS overall_sentiment_label
    FROM (
        SELECT payload_id, date, symbol, generate_subscripts(json_extract(ticker, '$.feed[*]'), 1) AS feed_position,
               unnest(json_extract(ticker, '$.feed[*]')) AS entry
        FROM tickers
    )
), typed AS (
    SELECT payload_id, date, symbol, feed_position, entry,
           try_strptime(regexp_extract(entry ->> 'time_published', '^\d{8}T\d{6}$'), '%Y%m%dT%H%M%S') AS published_at,
           CASE WHEN json_type(COLUMNS('title|url|summary|source|label')) = 'VARCHAR'
                THEN COLUMNS('title|url|summary|source|label') ->> '$' END
    FROM fields
)
SELECT *,
       feed_position <= 3
       AND (published_at IS NULL OR title || url || summary || source || overall_sentiment_label IS NULL) AS is_faulty
FROM typed
UNION ALL BY NAME
SELECT payload_id, true AS is_faulty FROM tickers WHERE json_type(ticker, '$.feed') IS DISTINCT FROM 'ARRAY'
UNION ALL BY NAME
SELECT payload_id, true AS is_faulty FROM documents WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
