"""Runnable jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under the cluster's shared
checkpoint directory.

Each ``*_sql`` module implements the jobs of its sibling module in plain DuckDB SQL. The queries
serve as a readable specification and as the reference implementation in tests.
"""
