"""Batch jobs. Each takes a SparkSession and the input table directory and returns its result.

Jobs that write output also take `output_dir`, which defaults to a new folder on shared storage.
The matching `*_sql` modules hold the DuckDB reference queries that the tests compare against.
"""
