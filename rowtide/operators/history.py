"""What a change log tells about the past of its rows: their versions, and changes it lacks.

Both need the record before each one, in the order of positions. One row may own a large share of
the log, so its records are compared across tasks (``with_previous``), never in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.operators.ordered import placed, with_previous
from rowtide.operators.records import decodable, fitting
from rowtide.session import work_dir
from rowtide.specs import TableSpec


def row_history(changes: DataFrame, key: str) -> DataFrame:
    """Every version of each row, with the position it held from and the one it held to (NULL: still).

    ``changes`` are keyed changes as ``apply_changes`` takes them. A version ends when a value changes,
    compared exactly with NULL equal to NULL, or when the row is deleted. A row inserted again
    starts a new version, even with the same values. A repeated position counts once; should its
    records differ, a delete decides, else the greatest values.
    """
    path = work_dir(changes.sparkSession, "history")
    values = [c for c in changes.columns if c not in (key, "_pos", "_deleted")]
    held = F.when(~F.col("_deleted"), F.struct(*values))
    once = changes.groupBy(key, "_pos").agg(F.max(F.struct("_deleted", held.alias("held"))).alias("c")).select(key, "_pos", "c.held")
    told = with_previous(placed(once, f"{path}/changes", [key, "_pos"]), key, ["held"])
    turns = told.where(~F.col("held").eqNullSafe(F.col("previous.held"))).select(key, "_pos", "held")
    # Sorted backwards, the row before is the one that ends this version.
    ended = with_previous(placed(turns, f"{path}/turns", [key, F.desc("_pos")]), key, ["_pos"])
    return ended.where(F.col("held").isNotNull()).select(
        key, *[F.col("held")[c].alias(c) for c in values], F.col("_pos").alias("from_pos"), F.col("previous._pos").alias("to_pos"))


def as_of(history: DataFrame, pos: int) -> DataFrame:
    """The table as it stood at a position, from its history."""
    held = (F.col("from_pos") <= pos) & (F.col("to_pos").isNull() | (F.col("to_pos") > pos))
    return history.where(held).drop("from_pos", "to_pos")


def _compared(fields: Column, spec: TableSpec) -> Column:
    """A row's values other than its key: text as it is, numbers by value, absent fields as NULL."""
    values = [fields[c].alias(c) if spec.column(c).dtype.simpleString() == "string" else fields[c].try_cast("double").alias(c)
              for c in spec.value_columns]
    return F.when(fields.isNotNull(), F.to_json(F.struct(*values)))


def change_chain(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """A table's enveloped changes with the rows before and after each, in a form that can be compared."""
    changes = decodable(fitting(decoded.where(F.col("topic") == spec.topic), spec)).where(F.col("envelope") & ~F.col("tombstone"))
    deletes = F.col("op") == "d"
    before = F.when(deletes, F.col("row_map")).otherwise(J.object_map("before"))
    return changes.select("topic", "key_id", "pos", "op", _compared(before, spec).alias("before"),
                          F.when(~deletes, _compared(F.col("row_map"), spec)).alias("after"))


def lost_changes(chain: DataFrame) -> DataFrame:
    """Changes whose old row is not what the record before left, so that the log must lack one between.

    ``chain`` comes from ``change_chain``, of one table or several. An update or a delete is reported if its
    old row differs from the expected one or only one of them exists, an insert if a row is expected.
    Snapshot records are never reported. Arrival does not matter; a repeated position counts once.
    """
    once = chain.groupBy("topic", "key_id", "pos").agg(F.max(F.struct("op", "before", "after")).alias("c"))
    rows = once.select(F.struct("topic", "key_id").alias("row_key"), "pos", "c.*")
    told = with_previous(placed(rows, work_dir(chain.sparkSession, "lost-changes"), ["row_key", "pos"]), "row_key", ["pos", "after"])
    expected = F.col("previous.after")
    lost = F.when(F.col("op").isin("u", "d"), ~F.col("before").eqNullSafe(expected)).when(F.col("op") == "c", expected.isNotNull())
    return told.where(lost).select("row_key.topic", "row_key.key_id", "pos", "op", F.col("previous.pos").alias("previous_pos"))
