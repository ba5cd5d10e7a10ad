"""Pipeline jobs, grouped by domain.

Functions that take DataFrames and tables implement the jobs. Those that take ``(spark, data_dir)``
run them end to end on a directory of input tables, in a scratch warehouse, and return the result.
Each package's ``sql`` module provides independent DuckDB reference queries for the tests.
"""

from datetime import datetime

# The as-of time that end-to-end runs use to evaluate validity, freshness and age.
REPORTING_TIME = datetime(2025, 7, 1)
