"""Readers and writers for Parquet tables and directories, CSV, relational databases and stored tables."""
