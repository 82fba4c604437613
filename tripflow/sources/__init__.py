"""Readers and writers for source CSV files, the Parquet lake, catalog tables and JDBC databases."""
