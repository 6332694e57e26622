"""Data sources and sinks: CSV files, Parquet tables, databases and scratch storage."""
