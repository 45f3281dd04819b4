"""Predefined queries that run each job on a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input folder is read-only: a job that
writes gets a new folder under ``spark.checkpoint.dir``, with copies of the data it updates.

Each module has a companion ``<module>_sql`` that defines the expected results independently, in DuckDB SQL.
"""
