-- uses: history_records
SELECT payload_id, ticker_position::INT AS ticker_position, day_position::INT AS day_position, symbol, date, fault
FROM history_records
WHERE day_position IS NOT NULL OR fault <> 'symbol'
