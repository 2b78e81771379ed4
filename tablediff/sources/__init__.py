"""Readers and writers: Parquet input; Parquet, CSV and JSON outputs."""
