"""The trip-specific model, reports and jobs.

Functions that take a ``(spark, tables_dir)`` pair are jobs: they read the
input tables from ``tables_dir`` and return the result DataFrame.  The other
functions take and return DataFrames.
"""
