-- uses: prices
WITH rebalances AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS day_before, lead(day) OVER (ORDER BY day) AS day_after
    FROM (SELECT max(date) AS day FROM prices GROUP BY date_trunc('month', date))
), known AS (
    SELECT DISTINCT ON (day, symbol, url) day, news_data.* FROM rebalances JOIN news_data ON date < day
    WHERE url IS NOT NULL ORDER BY ALL DESC NULLS LAST
), held AS (
    SELECT day, known.symbol FROM known JOIN prices ON prices.symbol = known.symbol AND prices.date = day
    WHERE date_trunc('month', time_published) = date_trunc('month', day) GROUP BY ALL
    HAVING count(*) FILTER (overall_sentiment_label IN ('Bullish', 'Somewhat-Bullish'))
         > count(*) FILTER (overall_sentiment_label IN ('Bearish', 'Somewhat-Bearish'))
), grown AS (
    SELECT day, base.symbol, arg_max(later.price, later.date) / max(base.price) AS growth
    FROM rebalances JOIN prices AS base ON base.date = day
    JOIN prices AS later ON later.symbol = base.symbol AND later.date BETWEEN day AND day_after GROUP BY ALL
), steps AS (
    SELECT day AS rebalance_date,
           (SELECT count(*) FROM held WHERE held.day = r.day) AS holdings,
           (SELECT count(*) FROM held WHERE held.day = r.day
            AND symbol NOT IN (SELECT symbol FROM held WHERE held.day = r.day_before)) AS bought,
           (SELECT count(*) FROM held WHERE held.day = r.day_before
            AND symbol NOT IN (SELECT symbol FROM held WHERE held.day = r.day)) AS sold,
           (SELECT avg(growth) FROM grown JOIN held USING (day, symbol) WHERE grown.day = r.day) AS portfolio,
           (SELECT avg(growth) FROM grown WHERE grown.day = r.day) AS market
    FROM rebalances AS r WHERE day_after IS NOT NULL
)
SELECT rebalance_date, holdings, bought, sold,
       100 * product(coalesce(portfolio, 1)) OVER (ORDER BY rebalance_date) AS portfolio_value,
       100 * product(market) OVER (ORDER BY rebalance_date) AS market_value
FROM steps
