"""User-facing jobs and reports.

Each takes a SparkSession and the directory containing the lender's tables, and returns a DataFrame.
Jobs that write tables also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, the matching ``_sql`` module
provides a DuckDB reference query that the tests compare the job against.
"""
