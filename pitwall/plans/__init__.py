"""Batch jobs. Each takes ``(spark, data)``, a SparkSession and a data directory, and returns a DataFrame.

The underlying transformations take DataFrames, so they can be reused on other inputs. Jobs that write
output use a new directory under ``spark.checkpoint.dir`` and never modify the data directory.
"""
