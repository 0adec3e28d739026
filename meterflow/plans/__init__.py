"""Batch jobs. Each is a function of (spark, data_dir) that reads its tables, applies operators and returns a result.

Jobs that persist tables take a `store_dir` and can be rerun against it. By default they use a new directory under
`spark.checkpoint.dir`. The `sql` directory contains equivalent DuckDB queries that the tests use as a reference.
"""
