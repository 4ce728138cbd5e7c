-- uses: mentions, co_mentioned_tickers
WITH RECURSIVE links (near, far) AS (
    SELECT symbol_a, symbol_b FROM co_mentioned_tickers UNION ALL SELECT symbol_b, symbol_a FROM co_mentioned_tickers
), reachable (symbol, near) AS (
    SELECT DISTINCT symbol, symbol FROM mentions UNION SELECT symbol, far FROM reachable JOIN links USING (near)
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT symbol, min(near) AS cluster_id FROM reachable GROUP BY symbol)
