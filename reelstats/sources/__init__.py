"""Scans and sinks: typed Parquet tables, ``::`` delimited text, Parquet output."""
