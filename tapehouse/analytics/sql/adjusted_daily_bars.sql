-- uses: distinct_bars
WITH adjusted (symbol, date, open, high, low, close) AS (
    SELECT symbol, date, open * (adjclose / close), high * (adjclose / close), low * (adjclose / close), adjclose
    FROM distinct_bars
    WHERE COLUMNS('open|high|low|close') > 0 AND isfinite(COLUMNS('open|high|low|close')) AND high >= low
), ranged AS (
    SELECT *, open / lag(close) OVER days - 1 AS overnight_gap,
           greatest(high - low, abs(high - lag(close) OVER days), abs(low - lag(close) OVER days)) AS true_range
    FROM adjusted WINDOW days AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, CASE WHEN count(*) OVER recent = 14 THEN avg(true_range) OVER recent END AS average_true_range
FROM ranged WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
