-- uses: build_fact_stocks
SELECT *
FROM (SELECT DISTINCT ON (symbol, date) * FROM build_fact_stocks ORDER BY ALL DESC NULLS LAST)
JOIN (SELECT stock_id, count(*) AS copies FROM build_fact_stocks GROUP BY ALL) USING (stock_id)
JOIN (SELECT stock_id, count(*) AS versions FROM (SELECT DISTINCT * FROM build_fact_stocks) GROUP BY ALL)
    USING (stock_id)
