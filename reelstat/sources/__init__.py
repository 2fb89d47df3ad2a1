"""Readers and writers: Parquet tables, partitioned silver, published gold, CSV files and lines."""
