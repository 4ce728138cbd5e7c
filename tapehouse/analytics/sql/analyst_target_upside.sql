-- uses: bars, latest_snapshots
WITH closes AS (
    SELECT symbol, last(close ORDER BY date, close) AS last_close FROM bars
    WHERE date IS NOT NULL AND isfinite(close) AND close > 0 GROUP BY symbol
), companies AS (
    SELECT *, [*COLUMNS('rating')] AS ratings FROM latest_snapshots
)
SELECT symbol, sector, last_close, analysttargetprice / last_close - 1 AS upside,
       CASE WHEN isfinite(dividendpershare) THEN dividendpershare / last_close END AS dividend_yield,
       CASE WHEN list_count(ratings) = 5 AND list_min(ratings) >= 0
            THEN list_sum(ratings[1:2]) / nullif(list_sum(ratings), 0) END AS buy_share,
       (rank() OVER (PARTITION BY sector ORDER BY upside DESC))::INT AS sector_place
FROM companies JOIN closes USING (symbol) WHERE isfinite(analysttargetprice) AND analysttargetprice > 0
