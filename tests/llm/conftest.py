"""Shared helpers for small tables that the tests build themselves."""

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

#: A table of documents with columns whose names the operators also use inside.
DOCUMENTS = StructType([
    StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
    StructField("source", StringType()), StructField("n_chars", IntegerType()), StructField("row", StringType()),
    StructField("id", StringType()), StructField("key", StringType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (id, text) or (id, text, source)."""

    def make(*rows):
        filled = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "r", "i", "k") for r in rows]
        return spark.createDataFrame(filled, DOCUMENTS)

    return make
