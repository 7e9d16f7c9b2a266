"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of Parquet input tables.

Queries that publish tables also take ``output_dir``; without it they write to scratch storage, which
lasts for the lifetime of the Spark application. Each module has a matching ``*_sql`` module with
DuckDB reference queries, which the tests use to verify the results.
"""
