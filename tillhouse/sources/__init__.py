"""Data sources and sinks: JSON, Parquet tables, databases and scratch space."""
