"""Readers and writers: Parquet tables, delimited files, JSON, fetched URLs."""
