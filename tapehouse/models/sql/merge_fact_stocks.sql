-- uses: build_fact_stocks, newest_deliveries
SELECT * FROM build_fact_stocks ANTI JOIN newest_deliveries USING (stock_id)
UNION ALL BY NAME
SELECT delivery.* EXCLUDE (arrival_id) FROM newest_deliveries AS delivery LEFT JOIN build_fact_stocks USING (stock_id)
