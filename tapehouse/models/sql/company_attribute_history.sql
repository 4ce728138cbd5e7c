-- uses: company_snapshots
WITH starts AS (
    SELECT symbol, name, exchange, sector, industry, date AS valid_from FROM company_snapshots
    QUALIFY [name, exchange, sector, industry]
            IS DISTINCT FROM lag([name, exchange, sector, industry]) OVER (PARTITION BY symbol ORDER BY date)
), periods AS (
    SELECT symbol, (row_number() OVER in_order)::INT AS version, name, exchange, sector, industry, valid_from,
           lead(valid_from) OVER in_order AS valid_to
    FROM starts WINDOW in_order AS (PARTITION BY symbol ORDER BY valid_from)
)
SELECT periods.*, count(*) AS snapshots
FROM periods JOIN company_snapshots USING (symbol)
WHERE date >= valid_from AND (valid_to IS NULL OR date < valid_to)
GROUP BY ALL
