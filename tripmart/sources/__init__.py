"""Readers and writers for raw files, CSV lookups, Parquet tables and the catalog."""
