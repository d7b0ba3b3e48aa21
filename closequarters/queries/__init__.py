"""Predefined queries over a folder of input tables, using the default study.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write files or tables
also take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
