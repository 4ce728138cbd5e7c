-- uses: bars, company_snapshots
SELECT bars.symbol, bars.date, close, volume, s.date AS snapshot_date, name, sector, industry, marketcapitalization
FROM bars ASOF LEFT JOIN company_snapshots AS s ON bars.symbol = s.symbol AND bars.date >= s.date
