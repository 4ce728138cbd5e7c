-- Every row of both bar feeds.
SELECT * FROM historical_data UNION ALL SELECT * FROM daily_data
