"""Predefined jobs. Each takes a SparkSession and the directory containing the input tables.

Input tables are never modified. Jobs that write data create the ``output`` directory (a scratch
directory by default) and return the result read back from it.

The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as references.
"""
