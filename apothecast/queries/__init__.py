"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables use a new store under ``spark.checkpoint.dir``. To choose the output location, call the
underlying job in ``apothecast.plans`` or ``apothecast.streaming``.
"""
