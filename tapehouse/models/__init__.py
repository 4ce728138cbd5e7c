"""The warehouse models: four staging views, the price fact table and the company and news dimensions."""
