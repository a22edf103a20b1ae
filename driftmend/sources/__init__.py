"""Readers for monthly Parquet files, CSV, JSON, user-supplied Python code and SQL."""
