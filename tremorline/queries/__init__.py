"""Predefined queries that run each job against a folder of landing tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new
work folder on shared storage, and the query returns the stored result. The ``*_sql`` modules hold
DuckDB reference queries for the tests, written independently of the Spark code.
"""
