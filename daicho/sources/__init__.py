"""Readers and writers for external data: Parquet tables, ZIP archives, CSV files and databases."""
