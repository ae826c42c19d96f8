"""Readers and writers: Parquet tables, CSV, JSON and versioned staging."""
