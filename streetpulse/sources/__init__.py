"""Data sources and sinks: Parquet tables, CSV directories, broker topics and persisted results."""
