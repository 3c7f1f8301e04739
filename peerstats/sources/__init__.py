"""Readers and writers: Parquet tables and the CSV layouts of the raw exports."""
