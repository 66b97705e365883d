"""Records in a message broker's own layout.

Such a record has ``topic, partition, offset, key, value, timestamp``, with key and value as bytes of
UTF-8 JSON text. ``format("kafka")`` delivers this layout as it is. Offsets order the records of one
partition only. A table's key may have several fields; all of them come from the record's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.session import broadcast_if_small
from rowtide.specs import TableSpec

#: What tells one record from all others, however often it is read.
RECORD = ["topic", "partition", "offset"]


def decode_keyed(raw: DataFrame, spec: TableSpec, typed: bool = True) -> DataFrame:
    """The records of a table's topic with their key fields, the value's fields as text, and a ``reason`` if malformed.

    ``fields`` maps the value's columns to their text, JSON null to NULL; it is NULL for a tombstone.
    Reasons: 'no_key'; 'bad_key', a key that is no JSON object; 'no_integer_key', one that lacks a
    key field as a whole number; 'bad_value', a value that is no complete JSON object; and, if
    ``typed``, 'bad_field', a value that does not fit its column's type.
    """
    texts = raw.where(F.col("topic") == spec.topic).select(
        *RECORD, "timestamp", "key", "value",
        *[F.when(F.is_valid_utf8(F.col(c).cast("string")), F.col(c).cast("string")).alias(f"_{c}") for c in ("key", "value")],
    )
    whole = ", ".join(f"{k} BIGINT" for k in spec.keys)
    parsed = texts.select(
        *RECORD, "timestamp", "key", "value", J.object_map("_value").alias("fields"),
        F.when(J.object_map("_key").isNotNull(), F.from_json("_key", whole)).alias("_ids"),
    )
    misfit = F.lit(False)
    for name in spec.value_columns if typed else []:
        sent = F.col("fields")[name]
        misfit = misfit | (sent.isNotNull() & sent.try_cast(spec.column(name).dtype).isNull())
    lacks = F.lit(False)
    for k in spec.keys:
        lacks = lacks | F.col("_ids")[k].isNull()
    reason = (
        F.when(F.col("key").isNull(), "no_key").when(F.col("_ids").isNull(), "bad_key").when(lacks, "no_integer_key")
        .when(F.col("value").isNotNull() & F.col("fields").isNull(), "bad_value").when(F.coalesce(misfit, F.lit(False)), "bad_field")
    )
    return parsed.select(*RECORD, "timestamp", "key", "value", reason.alias("reason"), *[F.col("_ids")[k].alias(k) for k in spec.keys], "fields")


def keyed_changes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes of a keyed table from its valid records, for ``apply_changes``.

    ``_pos`` is offset, then partition: a key's records lie in one partition unless the number of
    partitions changed.
    """
    return decoded.where(F.col("reason").isNull()).select(
        *spec.keys, *[F.col("fields")[c].try_cast(spec.column(c).dtype).alias(c) for c in spec.value_columns],
        F.struct("offset", "partition").alias("_pos"), F.col("value").isNull().alias("_deleted"),
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """The malformed records, with topic, partition, offset and reason, as they were sent."""
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD, "timestamp", "key", "value", "reason")


def consumer_pending(committed: DataFrame, log: DataFrame) -> DataFrame:
    """Per consumer group, topic and partition: the end of the partition, and what the group has not read.

    ``committed_offset`` is the next offset to read, NULL if nothing was read yet. The groups' offsets cut a
    partition into ranges. One scan of the log counts each range, and a group adds up those from its
    offset on, so more groups cost no more scans. Records that were read twice count once.
    """
    cuts = committed.groupBy("topic", "partition").agg(F.collect_set("committed_offset").alias("cuts"))
    records = log.groupBy(*RECORD).agg(F.min("timestamp").alias("timestamp"))
    start = F.array_max(F.filter("cuts", lambda c: c <= F.col("offset")))
    ranges = (
        records.join(broadcast_if_small(cuts), ["topic", "partition"])
        .groupBy("topic", "partition", start.alias("start"))
        .agg(F.count(F.lit(1)).alias("records"), F.max("offset").alias("last"), F.min("timestamp").alias("oldest"))
    )
    waits = F.col("committed_offset").isNull() | (F.col("start") >= F.col("committed_offset"))
    return (
        committed.join(ranges, ["topic", "partition"], "left")
        .groupBy("group_id", "topic", "partition", "committed_offset")
        .agg((F.max("last") + 1).alias("end_offset"), F.coalesce(F.sum(F.when(waits, F.col("records"))), F.lit(0)).alias("pending"),
             F.min(F.when(waits, F.col("oldest"))).alias("oldest_pending"))
    )
