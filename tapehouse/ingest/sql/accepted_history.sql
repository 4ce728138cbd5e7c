-- The days of the history payloads that have no fault.
-- uses: history_records
SELECT payload_id, symbol, date, open, high, low, close, adjclose, volume, unadjustedvolume, change, changepercent,
       vwap, label, changeovertime
FROM history_records
WHERE payload_id NOT IN (SELECT payload_id FROM history_records WHERE fault IS NOT NULL)
