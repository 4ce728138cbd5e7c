-- uses: keyed_deliveries
SELECT * EXCLUDE (arrival_id, received_at), arrival_id
FROM keyed_deliveries
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY received_at DESC, arrival_id DESC) = 1
