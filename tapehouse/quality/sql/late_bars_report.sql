-- uses: bars, marked_deliveries
WITH kept AS (SELECT symbol, date FROM bars UNION SELECT symbol, date FROM marked_deliveries WHERE admitted)
SELECT arrival_id, symbol, date, mark, (mark - date)::INT AS days_behind,
       NOT EXISTS (
           FROM kept WHERE kept.symbol IS NOT DISTINCT FROM late.symbol AND kept.date IS NOT DISTINCT FROM late.date
       ) AS lost
FROM marked_deliveries AS late WHERE NOT admitted
