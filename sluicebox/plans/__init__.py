"""Batch jobs, grouped by data domain.

A job is a function ``job(spark, data_dir, ...)`` that reads the landing tables under ``data_dir``
and returns a DataFrame. Jobs that also write tables take an ``output_dir``, which defaults to a new
directory on shared storage. A ``.sql`` file next to a job holds its DuckDB reference query, and the
tests compare the two results.
"""
