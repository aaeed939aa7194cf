"""End-to-end jobs and reports, organised by domain.

A report takes ``(spark, tables)``, where ``tables`` is a directory of ``<name>.parquet`` tables, and returns a
DataFrame. A ``run_*`` job takes its input and output locations. Each ``*_sql`` module provides DuckDB reference
queries for the corresponding report module, which the tests compare with the Spark results.
"""
