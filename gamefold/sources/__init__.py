"""Readers and writers: parquet tables, landed CSV text, zip archives, catalog, sinks."""
