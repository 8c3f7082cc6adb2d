"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant: a naive DuckDB reference implementation
without pruning. The tests compare the results of the two.
"""
