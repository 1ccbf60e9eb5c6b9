"""Readers and writers for Parquet tables, rule files, HTML files, CSV files and a JDBC database."""
