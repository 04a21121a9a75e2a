"""Ready-to-run queries over a directory of input tables, grouped by domain.

Each query is a function of ``(spark, data_dir)`` that loads its tables, runs the library's
operators and jobs on them and returns a DataFrame. Queries that write output accept ``out``, which
defaults to a new directory under ``spark.checkpoint.dir``.

The accompanying ``.sql`` files are reference implementations in plain DuckDB SQL. The tests compare
their results with those of the Spark queries.
"""
