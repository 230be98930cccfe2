"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Jobs that write tables do so into a fresh run folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Beside most jobs sits a DuckDB query over the same tables (``*_SQL``), which
states the job's result independently of Spark; the tests compare the two.
"""
