WITH quotes AS (
    SELECT symbol, timestamp AS quote_date, pe FROM daily_quotes WHERE timestamp IS NOT NULL AND isfinite(pe)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, volume DESC NULLS LAST, pe DESC) = 1
), sectors AS (
    SELECT symbol, last(sector ORDER BY date, sector) AS sector FROM company_info_data AS company
    WHERE date IS NOT NULL AND company.sector IS NOT NULL GROUP BY symbol
)
SELECT symbol, sector, quote_date, pe, median(pe) OVER (PARTITION BY sector) AS sector_median_pe,
       percent_rank() OVER (PARTITION BY sector ORDER BY pe) AS pe_percentile
FROM quotes JOIN sectors USING (symbol) WHERE pe > 0
