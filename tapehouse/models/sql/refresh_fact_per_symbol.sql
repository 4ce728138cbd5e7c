-- uses: bars, keyed_deliveries
SELECT delivery.* EXCLUDE (arrival_id, received_at)
FROM keyed_deliveries AS delivery
LEFT JOIN (SELECT symbol, max(date) AS mark FROM bars GROUP BY ALL) AS marks
       ON delivery.symbol IS NOT DISTINCT FROM marks.symbol
WHERE date IS NOT NULL AND (mark IS NULL OR date > mark)
