"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that write output also take an
``output_dir``, which defaults to the session's scratch directory. A ``.sql`` file next to a job
contains the equivalent DuckDB query.
"""
