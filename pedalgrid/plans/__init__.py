"""Batch jobs.

Each job is a function of ``(spark, data_dir)`` that returns its result. Jobs that write data also take an
``output`` directory, which defaults to a new one under the shared directory. Each ``x_sql`` module holds plain DuckDB
reference queries for module ``x``, which the tests compare its results against.
"""
