"""Ready-to-run queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is either a store or contains ``<name>.parquet`` tables, and is never modified. Queries that produce
tables write them to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a DuckDB reference implementation named ``<QUERY>_SQL``.
The reference SQL favours simplicity over scalability and defines the expected result that the tests compare the
query against.
"""
