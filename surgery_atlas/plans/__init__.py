"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that run a job write its output
to a new scratch folder; call the job directly to choose the folder. Each ``*_SQL`` constant is a
DuckDB reference query that gives the same result, or the exact values for an approximate query.
It is written for clarity rather than scale, and the tests compare the Spark query against it.
"""
