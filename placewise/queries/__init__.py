"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables also accept `out`, the output directory. It defaults to a new directory
under `spark.checkpoint.dir`.
"""
