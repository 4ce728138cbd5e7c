-- uses: latest_snapshots
SELECT *, market_cap / nullif(max(market_cap) OVER (), 0) AS market_share
FROM (
    SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
           sector, industry, count(*) AS companies,
           coalesce(sum(marketcapitalization) FILTER (marketcapitalization > 0), 0)::BIGINT AS market_cap
    FROM latest_snapshots GROUP BY ROLLUP (sector, industry)
)
