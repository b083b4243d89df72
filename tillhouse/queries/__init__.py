"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as Parquet (see :mod:`tillhouse.queries.archive`). Queries write
only to a scratch warehouse, so they cannot modify production tables. Each module has a companion
``_sql`` module with an independent DuckDB SQL reference implementation for the tests.
"""
