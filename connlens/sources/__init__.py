"""Readers and writers: Parquet tables, Zeek log text, processed CSV exports,
the reputation cache and the connections table."""
