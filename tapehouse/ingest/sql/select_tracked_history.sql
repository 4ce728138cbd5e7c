SELECT * FROM historical_data
WHERE date BETWEEN DATE '2025-01-02' AND DATE '2025-01-03' AND symbol IN (SELECT symbol FROM ticker_universe)
