"""Data sources and sinks: text folders, Parquet tables and the warehouse."""
