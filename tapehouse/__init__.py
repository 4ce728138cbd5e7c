"""An equity-market data warehouse on Spark: feed ingestion, core models, data quality checks and analytics."""

__version__ = "0.1.0"
