-- uses: bars, load_price_history
SELECT md5(symbol || '-' || date) AS stock_id, * FROM load_price_history WHERE date > (SELECT max(date) FROM bars)
