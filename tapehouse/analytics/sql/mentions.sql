SELECT DISTINCT symbol, url FROM news_data WHERE symbol IS NOT NULL AND url IS NOT NULL
