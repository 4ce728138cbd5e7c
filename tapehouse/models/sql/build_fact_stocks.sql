-- uses: stage_historical_bars, stage_daily_bars
SELECT * FROM stage_historical_bars UNION ALL BY NAME SELECT * FROM stage_daily_bars
