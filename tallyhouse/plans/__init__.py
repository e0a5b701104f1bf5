"""Runnable jobs over a folder of warehouse tables.

Every job takes ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` per table) and returns a DataFrame.
Jobs that write put their output under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
