-- uses: prices
WITH compared AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY date) AS previous FROM prices QUALIFY previous IS NOT NULL
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) FILTER (price > previous) AS advancers, count(*) FILTER (price < previous) AS decliners,
           count(*) FILTER (price = previous) AS unchanged
    FROM compared GROUP BY ALL
)
