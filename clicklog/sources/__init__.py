"""Readers and writers: Parquet tables, delivered text log lines, delimited files."""
