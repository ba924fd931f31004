"""Batch jobs. Each applies operators to the tables in a data directory and returns a DataFrame.

Jobs that publish a table also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the matching job
module, and the tests compare their results.
"""
