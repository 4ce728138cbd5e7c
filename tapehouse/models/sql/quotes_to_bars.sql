SELECT symbol, timestamp AS date, open, dayhigh AS high, daylow AS low, price AS close, NULL::DOUBLE AS adjclose,
       volume, NULL::BIGINT AS unadjustedvolume, change, changespercentage AS changepercent, NULL::DOUBLE AS swap,
       NULL::VARCHAR AS label, NULL::DOUBLE AS changeovertime
FROM daily_quotes
