-- uses: distinct_bars
SELECT symbol, date, lag(date) OVER days AS previous_date,
       lag(close / adjclose) OVER days / (close / adjclose) AS split_ratio,
       CASE WHEN split_ratio > 1.2 THEN 'split' WHEN split_ratio < 0.8 THEN 'reverse_split' END AS kind
FROM distinct_bars WHERE isfinite(close) AND close > 0 AND isfinite(adjclose) AND adjclose > 0
WINDOW days AS (PARTITION BY symbol ORDER BY date)
QUALIFY kind IS NOT NULL
