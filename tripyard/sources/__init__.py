"""Readers: Parquet tables and trees, CSV (raw, typed, inferred), external tables, JDBC."""
