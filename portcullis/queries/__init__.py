"""Predefined queries over a directory of input tables (see :mod:`portcullis.sources.tables`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never
modified: queries that update a table work on a copy in the shared scratch directory and return the
stored result.

A ``*_SQL`` constant is the DuckDB reference implementation of the query above it, written for
clarity rather than scale. The tests compare the two results.
"""
