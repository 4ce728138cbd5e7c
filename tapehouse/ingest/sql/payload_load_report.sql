-- uses: history_records, quote_records, overview_records, news_records
WITH judged AS (
    SELECT 'history' AS feed, payload_id, fetched_at, false AS is_skipped, count(fault) > 0 AS is_rejected,
           count(day_position) AS row_count
    FROM history_payloads LEFT JOIN history_records USING (payload_id) GROUP BY ALL
    UNION ALL
    SELECT 'quote', payload_id, fetched_at, false, coalesce(bool_or(is_faulty), false), count(entry)
    FROM quote_payloads LEFT JOIN quote_records USING (payload_id) GROUP BY ALL
    UNION ALL
    SELECT 'news', payload_id, fetched_at, false, coalesce(bool_or(is_faulty), false),
           count(*) FILTER (feed_position <= 3)
    FROM news_payloads LEFT JOIN news_records USING (payload_id) GROUP BY ALL
    UNION ALL
    SELECT 'overview', payload_id, fetched_at, payload_id NOT IN (SELECT payload_id FROM overview_records),
           run_id IN (SELECT run_id FROM overview_records WHERE is_faulty), 1
    FROM overview_payloads
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS payloads,
       count(*) FILTER (NOT is_skipped AND NOT is_rejected) AS accepted, count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (is_rejected AND NOT is_skipped) AS rejected,
       coalesce(sum(row_count) FILTER (NOT is_skipped AND NOT is_rejected), 0)::BIGINT AS loadable_rows
FROM judged GROUP BY ALL
