-- Every quote of every payload with its typed fields, and one faulty row for each body that is not a list.
WITH documents AS (
    SELECT payload_id, CASE WHEN json_valid(body) THEN body END AS document FROM quote_payloads
), fields AS (
    SELECT *, entry -> 'symbol' AS symbol, entry -> 'name' AS name, entry -> 'exchange' AS exchange,
           entry ->> 'price' AS price, entry ->> 'changesPercentage' AS changespercentage,
           entry ->> 'change' AS change, entry ->> 'dayLow' AS daylow, entry ->> 'dayHigh' AS dayhigh,
           entry ->> 'yearHigh' AS yearhigh, entry ->> 'yearLow' AS yearlow, entry ->> 'marketCap' AS marketcap,
           entry ->> 'priceAvg50' AS priceavg50, entry ->> 'priceAvg200' AS priceavg200, entry ->> 'volume' AS volume,
           entry ->> 'avgVolume' AS avgvolume, entry ->> 'open' AS open, entry ->> 'previousClose' AS previousclose,
           entry ->> 'eps' AS eps, entry ->> 'pe' AS pe, entry ->> 'sharesOutstanding' AS sharesoutstanding,
           entry ->> 'timestamp' AS timestamp
    FROM (SELECT payload_id, unnest(json_extract(document, '$[*]')) AS entry FROM documents)
), readable AS (
    SELECT payload_id, entry,
           CASE WHEN json_type(COLUMNS('symbol|name|exchange')) = 'VARCHAR'
                THEN COLUMNS('symbol|name|exchange') ->> '$' END,
           regexp_extract(COLUMNS(* EXCLUDE (payload_id, entry, symbol, name, exchange)),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM fields
), typed AS (
    SELECT payload_id, entry, symbol, name, exchange,
           nullif(nullif(try_cast(COLUMNS('^(price|change|day|year|market|open|previous|eps|pe)') AS DOUBLE), 'inf'),
                  '-inf'),
           try_cast(trunc(try_cast(COLUMNS('volume|shares|timestamp') AS DECIMAL(38, 18))) AS BIGINT)
    FROM readable
)
SELECT *, entry NOT IN (SELECT entry FROM typed WHERE COLUMNS(*) IS NOT NULL) AS is_faulty FROM typed
UNION ALL BY NAME SELECT payload_id, true AS is_faulty FROM documents WHERE json_type(document) IS DISTINCT FROM 'ARRAY'
