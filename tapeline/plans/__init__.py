"""Composed jobs: each reads the domain tables of a data folder and returns a DataFrame.

Job functions take ``(spark, data_dir)``; tables are read from
``<data_dir>/<table>.parquet``.  Jobs that write tables write them into a new
run folder under the session's shared checkpoint folder and return what they
wrote, read back, so the returned plan starts from the written files.
"""
