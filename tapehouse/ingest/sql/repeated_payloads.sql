WITH payloads (feed, payload_id, fetched_at, body) AS (
    SELECT 'history', payload_id, fetched_at, body FROM history_payloads
    UNION ALL SELECT 'quote', payload_id, fetched_at, body FROM quote_payloads
    UNION ALL SELECT 'overview', payload_id, fetched_at, body FROM overview_payloads
    UNION ALL SELECT 'news', payload_id, fetched_at, body FROM news_payloads
)
SELECT feed, payload_id, fetched_at, first(payload_id) OVER landings AS first_payload_id,
       first(fetched_at) OVER landings AS first_fetched_at
FROM payloads WHERE body IS NOT NULL
WINDOW landings AS (PARTITION BY feed, body ORDER BY fetched_at, payload_id)
QUALIFY payload_id <> first_payload_id
