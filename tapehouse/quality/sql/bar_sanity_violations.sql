WITH tested AS (
    SELECT *, [open, high, low, close, adjclose] AS prices
    FROM (SELECT 'history' AS feed, * FROM historical_data UNION ALL SELECT 'daily', * FROM daily_data)
), broken AS (
    SELECT feed, symbol, date, unnest([
        CASE WHEN list_count(prices) < 5 OR volume IS NULL THEN 'missing_value' END,
        CASE WHEN list_bool_or([p <= 0 OR NOT isfinite(p) FOR p IN prices]) THEN 'bad_price' END,
        CASE WHEN list_bool_or([high < p AND NOT isnan(p) FOR p IN [open, close, low]]) THEN 'high_too_low' END,
        CASE WHEN NOT isnan(low) AND (low > open OR low > close) THEN 'low_too_high' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ]) AS rule
    FROM tested
)
SELECT *, count(*) AS bad_rows FROM broken WHERE rule IS NOT NULL GROUP BY ALL
