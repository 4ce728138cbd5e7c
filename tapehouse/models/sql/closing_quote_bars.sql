-- uses: quotes_to_bars
SELECT * FROM quotes_to_bars WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY volume DESC NULLS LAST, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             change DESC NULLS LAST, changepercent DESC NULLS LAST
) = 1
