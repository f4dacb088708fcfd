"""Data sources and sinks: input directories, CSV files, Parquet tables and SQL databases."""
