"""Predefined plans that run each job on a directory of input tables.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Its only inputs are the
``<table>.parquet`` files in ``data_dir``, which it never modifies. It writes any output to a new
path in the shared scratch directory and uses the dates in ``plans.dates``. Plans serve as dry runs for
new extracts and as usage examples for the library.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, used as a reference in tests.
"""
