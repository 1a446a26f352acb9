"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
inputs as ``<name>.parquet``, and returns a DataFrame.  Jobs that keep
results write them under ``out_dir`` (default: a new folder under the
session's ``spark.checkpoint.dir``) and return the stored table.
"""
