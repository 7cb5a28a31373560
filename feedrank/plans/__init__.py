"""Runnable jobs and reports.

Each takes a SparkSession and `data_dir`, the directory of the raw tables, and returns a DataFrame.
Jobs that write output also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module contains the DuckDB reference queries that the tests
use to verify the results of the corresponding Spark module.
"""
