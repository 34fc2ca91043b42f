"""Named queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

A module's ``*_sql`` counterpart provides equivalent DuckDB SQL where possible, and the tests
compare the two results. Queries never write to ``data_dir``: their output goes to the
application's own directory under ``spark.checkpoint.dir``.
"""
