"""Data sources and sinks: landing zone CSV files, Parquet datasets and the warehouse."""
