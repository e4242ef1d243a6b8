"""Readers and writers: Parquet tables, CSV, JSON, relational databases and lookup services."""
