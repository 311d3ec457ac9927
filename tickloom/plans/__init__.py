"""Batch jobs and reports.

Functions that take `(spark, data_dir)` read their input tables from that directory and return the result. Modules
ending in `_sql` hold equivalent DuckDB SQL queries, which serve as readable reference implementations for the tests.
"""
