"""Output sinks: Parquet tables with atomic writes."""
