"""Readers for the relational source: Parquet folders, JDBC databases and CSV dumps."""
