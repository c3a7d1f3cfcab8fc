"""Record-level, column-level and cross-feed data quality checks."""
