-- Each history payload with its list of tickers, which is null unless the body has one.
SELECT payload_id, fetched_at::DATE AS fetch_date,
       CASE WHEN json_type(document, '$.historicalStockList') = 'ARRAY'
            THEN json_extract(document, '$.historicalStockList[*]') END AS tickers
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM history_payloads)
