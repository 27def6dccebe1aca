"""Runnable jobs: each reads the project's tables from a folder and returns its result.

Every job takes `(spark, data_dir)` plus keyword parameters with the
project's defaults.  Where a job's result can be stated in SQL, the same
module holds that SQL as a constant named `<JOB>_SQL`, written for DuckDB
over the raw tables; the test suite runs both and compares them.
"""
