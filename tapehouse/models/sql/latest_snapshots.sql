-- uses: company_snapshots
SELECT * FROM company_snapshots QUALIFY date = max(date) OVER (PARTITION BY symbol)
