-- uses: mentions
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS articles FROM mentions)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_articles, a.articles AS articles_a,
       b.articles AS articles_b, count(*) / (a.articles + b.articles - count(*)) AS overlap
FROM counted AS a JOIN counted AS b ON a.url = b.url AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.articles, b.articles HAVING count(*) >= 2
