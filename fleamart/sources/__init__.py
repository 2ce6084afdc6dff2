"""Readers and writers: Parquet tables, market CSV exports and JDBC tables."""
