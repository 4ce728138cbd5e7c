SELECT DISTINCT symbol, timestamp AS move_date, if(changespercentage > 0, 'up', 'down') AS direction,
       url, time_published
FROM daily_quotes JOIN news_data USING (symbol)
WHERE isfinite(changespercentage) AND abs(changespercentage) >= 3 AND url IS NOT NULL
  AND time_published BETWEEN timestamp - 2 AND timestamp
