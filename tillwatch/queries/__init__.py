"""Predefined queries. Each takes a SparkSession and the directory containing the payment processor's tables.

Queries that persist output write it to a new directory under ``spark.checkpoint.dir`` and return the
written data. To choose the output directory, call the jobs in ``plans`` and ``streaming`` directly.
"""
