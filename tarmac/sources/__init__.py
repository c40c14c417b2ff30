"""Readers and writers: Parquet tables, headerless result CSV, document collections, flight files."""
