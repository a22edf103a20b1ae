"""Built-in queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
warehouse in the shared scratch directory and never write to ``data_dir``. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
