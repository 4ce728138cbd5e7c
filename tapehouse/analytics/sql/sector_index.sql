-- uses: price_returns, company_snapshots
WITH weighted AS MATERIALIZED (
    SELECT r.date, daily_return, sector, marketcapitalization AS weight
    FROM price_returns AS r ASOF JOIN company_snapshots AS s ON r.symbol = s.symbol AND r.date > s.date
)
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM (
    SELECT sector, date, count(*) AS members, sum(weight * daily_return) / sum(weight) AS sector_return
    FROM weighted WHERE sector IS NOT NULL AND weight > 0 GROUP BY ALL
)
