-- Every day of every history payload with its typed fields and its first fault; also each missing list.
-- uses: history_documents
WITH tickers AS (
    SELECT payload_id, ticker_position,
           CASE WHEN json_type(ticker, '$.symbol') = 'VARCHAR' THEN ticker ->> 'symbol' END AS symbol,
           CASE WHEN json_type(ticker, '$.historical') = 'ARRAY'
                THEN json_extract(ticker, '$.historical[*]') END AS entries
    FROM (
        SELECT payload_id, generate_subscripts(tickers, 1) AS ticker_position, unnest(tickers) AS ticker
        FROM history_documents
    )
), spelled AS (
    SELECT *, entry ->> 'date' AS date, entry ->> 'open' AS open, entry ->> 'high' AS high, entry ->> 'low' AS low,
           entry ->> 'close' AS close, entry ->> 'adjClose' AS adjclose, entry ->> 'volume' AS volume,
           entry ->> 'unadjustedVolume' AS unadjustedvolume, entry ->> 'change' AS change,
           entry ->> 'changePercent' AS changepercent, entry ->> 'vwap' AS vwap,
           entry ->> 'changeOverTime' AS changeovertime
    FROM (
        SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS day_position, unnest(entries) AS entry
        FROM tickers
    )
), readable AS (
    SELECT payload_id, ticker_position, day_position, entry, symbol,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END AS date,
           CASE WHEN json_type(entry, '$.label') = 'VARCHAR' THEN entry ->> 'label' END AS label,
           regexp_extract(COLUMNS('open|high|low|close|volume|change|vwap'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM spelled
), typed AS (
    SELECT payload_id, ticker_position, day_position, entry, symbol, date, label,
           nullif(nullif(try_cast(COLUMNS('open|high|low|close|change|vwap') AS DOUBLE), 'inf'), '-inf'),
           try_cast(trunc(try_cast(COLUMNS('volume') AS DECIMAL(38, 18))) AS BIGINT)
    FROM readable
)
SELECT *,
       CASE WHEN symbol IS NULL THEN 'symbol' WHEN date IS NULL THEN 'date' WHEN open IS NULL THEN 'open'
            WHEN high IS NULL THEN 'high' WHEN low IS NULL THEN 'low' WHEN close IS NULL THEN 'close'
            WHEN adjclose IS NULL THEN 'adjclose' WHEN volume IS NULL THEN 'volume'
            WHEN unadjustedvolume IS NULL THEN 'unadjustedvolume' WHEN change IS NULL THEN 'change'
            WHEN changepercent IS NULL THEN 'changepercent' WHEN vwap IS NULL THEN 'vwap'
            WHEN label IS NULL THEN 'label' WHEN changeovertime IS NULL THEN 'changeovertime' END AS fault
FROM typed
UNION ALL BY NAME SELECT payload_id, ticker_position, symbol, 'historical' AS fault FROM tickers WHERE entries IS NULL
UNION ALL BY NAME SELECT payload_id, ticker_position, 'symbol' AS fault
    FROM tickers WHERE symbol IS NULL AND entries = []
UNION ALL BY NAME SELECT payload_id, 'body' AS fault FROM history_documents WHERE tickers IS NULL
