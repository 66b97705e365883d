"""Reading a change log as a batch or a stream.

Operators take DataFrames, so the log can come from files, a table or a broker
(``format("kafka")`` where installed). This module covers the file form: a
folder of Parquet files, or a single Parquet file, in the raw record layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.specs import CHANGE_LOG_SCHEMA


def read_changes(spark: SparkSession, path: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """The log at ``path``, optionally only ``start <= pos <= end`` (pushed into the scan)."""
    df = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("pos") >= start)
    if end is not None:
        df = df.where(F.col("pos") <= end)
    return df


#: Bytes of log files that one micro-batch takes up. A batch has a fixed cost, so small files share one.
BATCH_BYTES = 512 << 20


def stream_changes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: StructType = CHANGE_LOG_SCHEMA) -> DataFrame:
    """The log at ``path`` as a stream with a fixed schema (schemas are never inferred on streams).

    A folder streams its files as they appear. A single file is streamed from its
    parent folder through a file-name filter. A micro-batch takes files up to
    ``BATCH_BYTES``, or ``max_files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
