"""Avro files that carry their own schema.

Spark's Avro source is an external module; when its short name is not
registered, the file format class is named directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> str:
    df.write.format(AVRO_FORMAT).mode("errorifexists").save(path)
    return path


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
