-- The greatest bar of each symbol and date.
-- uses: bars
SELECT DISTINCT ON (symbol, date) * FROM bars WHERE symbol IS NOT NULL AND date IS NOT NULL ORDER BY ALL DESC NULLS LAST
