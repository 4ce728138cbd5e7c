"""Machine learning on warehouse data: classification, forecasting, clustering, factors and similarity search."""
