-- uses: price_returns
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, symbol))::INT AS place,
       symbol, price, daily_return
FROM price_returns WHERE daily_return <> 0 QUALIFY place <= 10
