"""Predefined jobs that read both sources' Parquet tables from a directory.

Each job takes `(spark, source_dir)` and returns a DataFrame with monetary values as doubles. Jobs
that write output also take `out_dir`, which defaults to a new directory in shared storage.

Where a job's result can be expressed in SQL, a file named after the job holds the equivalent DuckDB
query. That query is the job's specification, and the tests validate the job against it.
"""
