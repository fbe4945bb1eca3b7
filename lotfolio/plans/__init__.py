"""Predefined queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries that write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. ``sql/`` contains reference SQL implementations of most queries for the tests.
"""
