"""Readers and writers for export and report files, Parquet tables and SQL databases."""
