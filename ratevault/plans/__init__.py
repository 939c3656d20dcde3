"""Predefined runs for every job and report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is an input directory with one ``<table>.parquet`` per table, or a warehouse. Runs that
persist output write to ``location``. If it is omitted, they write to a new scratch directory under
``spark.checkpoint.dir`` and leave existing warehouses unchanged.

The ``sql`` directory contains equivalent plain SQL queries, as an independent check.
"""
