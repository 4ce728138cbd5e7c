-- uses: history_records, quote_records, overview_records, news_records
WITH entries AS (
    SELECT 'history' AS feed, entry FROM history_records
    UNION ALL SELECT 'quote', entry FROM quote_records
    UNION ALL SELECT 'overview', entry FROM overview_records
    UNION ALL SELECT 'news', entry FROM news_records
), members AS (
    SELECT feed, unnest(json_keys(entry)) AS field, json_type(unnest(json_extract(entry, '$.*'))) AS kind FROM entries
), known (feed, fields) AS (
    VALUES ('history', ['date', 'open', 'high', 'low', 'close', 'adjClose', 'volume', 'unadjustedVolume', 'change',
                        'changePercent', 'vwap', 'label', 'changeOverTime']),
           ('quote', ['symbol', 'name', 'exchange', 'price', 'changesPercentage', 'change', 'dayLow', 'dayHigh',
                      'yearHigh', 'yearLow', 'marketCap', 'priceAvg50', 'priceAvg200', 'open', 'previousClose', 'eps',
                      'pe', 'volume', 'avgVolume', 'sharesOutstanding', 'timestamp']),
           ('overview', ['Symbol', 'AssetType', 'Name', 'Description', 'Exchange', 'Currency', 'Country', 'Sector',
                         'Industry', 'MarketCapitalization', 'DividendPerShare', 'AnalystTargetPrice',
                         'AnalystRatingStrongBuy', 'AnalystRatingBuy', 'AnalystRatingHold', 'AnalystRatingSell',
                         'AnalystRatingStrongSell']),
           ('news', ['title', 'url', 'time_published', 'summary', 'source', 'overall_sentiment_label'])
)
SELECT feed, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS records, list_contains(fields, field) AS expected
FROM members JOIN known USING (feed) GROUP BY ALL
