-- uses: prices, company_snapshots, scored_articles
SELECT p.symbol, p.date, price, name, sector, marketcapitalization, count(url) AS articles_7d,
       count(*) FILTER (score > 0) AS bullish_7d, count(*) FILTER (score < 0) AS bearish_7d
FROM prices AS p
ASOF LEFT JOIN company_snapshots AS s ON p.symbol = s.symbol AND p.date >= s.date
LEFT JOIN scored_articles AS a ON p.symbol = a.symbol AND time_published BETWEEN p.date - 6 AND p.date
GROUP BY ALL
