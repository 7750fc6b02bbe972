"""Readers and writers for Parquet tables, storage objects, bar CSV files and tables that support upserts."""
