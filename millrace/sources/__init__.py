"""Readers and writers for Parquet tables, CSV, text, JSON, databases and remote services."""
