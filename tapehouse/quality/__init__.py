"""Data quality checks: invalid bars, gaps, late-arriving data, feed freshness and referential integrity."""
