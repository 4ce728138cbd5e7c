-- Every overview body that is JSON, with its typed fields.
WITH fields AS (
    SELECT payload_id, run_id, fetched_at::DATE AS date, entry, entry -> 'Symbol' AS symbol,
           entry -> 'AssetType' AS assettype, entry -> 'Name' AS name, entry -> 'Description' AS description,
           entry -> 'Exchange' AS exchange, entry -> 'Currency' AS currency, entry -> 'Country' AS country,
           entry -> 'Sector' AS sector, entry -> 'Industry' AS industry,
           entry ->> 'MarketCapitalization' AS marketcapitalization, entry ->> 'DividendPerShare' AS dividendpershare,
           entry ->> 'AnalystTargetPrice' AS analysttargetprice,
           entry ->> 'AnalystRatingStrongBuy' AS analystratingstrongbuy,
           entry ->> 'AnalystRatingBuy' AS analystratingbuy, entry ->> 'AnalystRatingHold' AS analystratinghold,
           entry ->> 'AnalystRatingSell' AS analystratingsell,
           entry ->> 'AnalystRatingStrongSell' AS analystratingstrongsell
    FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS entry FROM overview_payloads)
    WHERE entry IS NOT NULL
), readable AS (
    SELECT payload_id, run_id, date, entry,
           CASE WHEN json_type(COLUMNS('symbol|type|name|description|exchange|currency|country|sector|industry'))
                     = 'VARCHAR'
                THEN COLUMNS('symbol|type|name|description|exchange|currency|country|sector|industry') ->> '$' END,
           regexp_extract(COLUMNS('capital|dividend|target'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'),
           regexp_extract(regexp_replace(COLUMNS('rating'), '^-$', '-1'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM fields
), typed AS (
    SELECT payload_id, run_id, entry, symbol, date, assettype, name, description, exchange, currency, country, sector,
           industry, try_cast(trunc(try_cast(COLUMNS('capital') AS DECIMAL(38, 18))) AS BIGINT),
           nullif(nullif(try_cast(COLUMNS('dividend|target') AS DOUBLE), 'inf'), '-inf'),
           try_cast(trunc(try_cast(COLUMNS('rating') AS DECIMAL(38, 18))) AS BIGINT)
    FROM readable
)
SELECT *, payload_id NOT IN (SELECT payload_id FROM typed WHERE COLUMNS(*) IS NOT NULL) AS is_faulty FROM typed
