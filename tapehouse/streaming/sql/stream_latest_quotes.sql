SELECT symbol, timestamp AS quote_date, price, changespercentage, volume
FROM daily_quotes WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC, volume DESC NULLS LAST, price DESC, changespercentage DESC NULLS LAST
) = 1
