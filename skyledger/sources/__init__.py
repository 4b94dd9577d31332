"""Readers and writers: Parquet tables, raw JSON feeds, SQL databases."""
