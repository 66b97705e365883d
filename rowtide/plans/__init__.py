"""End-to-end jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that
write targets, quarantines or layouts put them in a fresh folder under the
shared root named by ``spark.checkpoint.dir``.
"""
