"""Predefined queries. Each takes a SparkSession and a folder of ``<table>.parquet`` tables.

The input folder is never modified. Queries that run a job operate on copies in scratch space,
and their results remain readable until the Spark application ends.
"""
