"""Readers and writers: Parquet tables, raw JSON lines, JSON export and key-range reads."""
