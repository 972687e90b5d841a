"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries never modify their input, and write any output to
a new directory under ``spark.checkpoint.dir`` unless given a path. Queries that can be expressed in plain SQL have a
``.sql`` file of the same name in the same package, and the tests compare the two results.
"""
