"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it
with a scratch output path and return its output. The ``*_SQL`` constant next to a query is a
simple reference implementation in DuckDB SQL, and the tests compare the two results.
"""
