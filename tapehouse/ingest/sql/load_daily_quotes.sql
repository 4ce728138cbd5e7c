-- uses: quote_records
SELECT symbol, name, price, changespercentage, change, daylow, dayhigh, yearhigh, yearlow, marketcap, priceavg50,
       priceavg200, exchange, volume, avgvolume, open, previousclose, eps, pe, sharesoutstanding,
       make_timestamp(timestamp * 1000000)::DATE AS timestamp
FROM quote_records
WHERE payload_id NOT IN (SELECT payload_id FROM quote_records WHERE is_faulty)
