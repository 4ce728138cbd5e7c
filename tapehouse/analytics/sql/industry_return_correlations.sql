-- uses: price_returns
WITH industries AS (
    SELECT symbol, last(industry ORDER BY date, industry) AS industry FROM company_info_data AS company
    WHERE date IS NOT NULL AND company.industry IS NOT NULL GROUP BY symbol
), daily AS (
    SELECT industry, date, avg(daily_return) AS mean FROM price_returns JOIN industries USING (symbol) GROUP BY ALL
)
SELECT a.industry AS industry_a, b.industry AS industry_b, count(*) AS shared_days,
       CASE WHEN count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1 THEN corr(a.mean, b.mean) END AS correlation
FROM daily AS a JOIN daily AS b ON a.date = b.date AND a.industry < b.industry
GROUP BY ALL HAVING count(*) >= 20
