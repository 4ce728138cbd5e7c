-- uses: build_fact_stocks, keyed_deliveries
SELECT date, count(*) AS bar_count, count(DISTINCT stock_id) AS stock_count, written_in_run
FROM (
    SELECT date, stock_id, 1 AS written_in_run FROM build_fact_stocks
    UNION ALL SELECT date, stock_id, 2 FROM keyed_deliveries WHERE date > (SELECT max(date) FROM build_fact_stocks)
)
GROUP BY ALL
