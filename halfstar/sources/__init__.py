"""Readers and parsers for Parquet tables, delimited text files and zip archives."""
